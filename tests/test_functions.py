import datetime as dt

from scorelake.functions import (calendar_days, elapsed_days, keyword_match, parse_int, parse_number,
                                 parse_timestamp, recode, whole_years)


def test_parse_number_accepts_plain_decimals_only(spark):
    # Made-up raw values, including the junk forms seen in extracts.
    vals = [" 2350.5 ", "12", "-3.", ".5", "2350,5", "NaN", "N/A", "#VALEUR!", "?", "-", "", None, "1e3"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_number("s")).collect()]
    assert got == [2350.5, 12.0, -3.0, 0.5, None, None, None, None, None, None, None, None, None]


def test_parse_int_rejects_decimals(spark):
    df = spark.createDataFrame([(" 1 ",), ("0",), ("1.0",), ("x",), (None,)], "s string")
    assert [r[0] for r in df.select(parse_int("s")).collect()] == [1, 0, None, None, None]


def test_parse_timestamp_upper_case_months_and_junk(spark):
    df = spark.createDataFrame([("01FEB2025:02:07:13",), (" 29FEB2024:00:00:00 ",), ("31FEB2025:00:00:00",),
                                ("",), (None,), ("2025-02-01",)], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got == [dt.datetime(2025, 2, 1, 2, 7, 13), dt.datetime(2024, 2, 29), None, None, None, None]
    assert df.select(parse_timestamp("s")).schema[0].dataType.simpleString() == "timestamp_ntz"


def test_day_and_year_differences(spark):
    df = spark.sql("""select timestamp_ntz'2024-01-01 23:00:00' a, timestamp_ntz'2024-01-02 01:00:00' b,
                      timestamp_ntz'2024-02-29 00:00:00' c, timestamp_ntz'2025-02-28 00:00:00' d""")
    r = df.select(elapsed_days("a", "b"), calendar_days("a", "b"), whole_years("c", "d"),
                  elapsed_days("b", "a")).collect()[0]
    assert tuple(r) == (0, 1, 0, 0)


def test_keyword_rules(spark):
    df = spark.createDataFrame([("report d'echeance",), ("ECHEANCE REPORTEE",), ("PRÉLÈVEMENT",), (None,)], "s string")
    in_order = [r[0] for r in df.select(keyword_match("s", "REPORT..ECHEANCE")).collect()]
    any_order = [r[0] for r in df.select(keyword_match("s", "REPORT..ECHEANCE", any_order=True)).collect()]
    accents = [r[0] for r in df.select(keyword_match("s", "PRELEV")).collect()]
    assert in_order == [True, False, False, False]
    assert any_order == [True, True, False, False]
    assert accents == [False, False, False, False]


def test_recode_groups(spark):
    df = spark.createDataFrame([("Monsieur",), ("Madame",), ("SARL",), (None,), ("MONSIEUR",)], "s string")
    got = [r[0] for r in df.select(recode("s", {"HOMME": ["Monsieur"], "FEMME": ["Madame"]}, "INCONNU", "AUTRE")).collect()]
    assert got == ["HOMME", "FEMME", "AUTRE", "INCONNU", "AUTRE"]
