"""Properties of the panel jobs on small hand-built inputs."""

from scorelake.operators import cleaning, panel
from scorelake.operators.contacts import contact_features
from scorelake.sources.schemas import RAW_COLUMNS


def _raw(spark, table, rows):
    cols = RAW_COLUMNS[table]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in cols))


def _spine(spark):
    # Made-up label rows: repeats, a padded flag, a blank cutoff and a NULL key.
    return panel.spine(_raw(spark, "subscription_flags", [
        {"tiers_client": "0001", "periode_trt": "022025", "date_trt_extr": "01FEB2025:02:00:00", "flag_transfo": "0"},
        {"tiers_client": "0001", "periode_trt": "022025", "date_trt_extr": "01FEB2025:02:00:00", "flag_transfo": " 1 "},
        {"tiers_client": "0002", "periode_trt": "022025", "date_trt_extr": "", "flag_transfo": "0"},
        {"tiers_client": None, "periode_trt": "022025", "date_trt_extr": "01FEB2025:02:00:00", "flag_transfo": "1"},
    ]))


def _contacts(spark, extra=()):
    # Made-up contact rows with junk counters ('NaN', decimal comma).
    rows = [
        {"id_tier": "0001", "periode_j": "10JAN2025:00:00:00", "flag": "Sms ", "rtc": "A", "nb_sms_recu_j": "2"},
        {"id_tier": "0001", "periode_j": "10JAN2025:00:00:00", "flag": "voice", "rtc": None, "nb_sms_recu_j": "NaN"},
        {"id_tier": "0001", "periode_j": "20JAN2025:12:00:00", "flag": "SMS", "rtc": "B", "nb_sms_recu_j": "1,5"},
        {"id_tier": "0002", "periode_j": "20JAN2025:12:00:00", "flag": "SMS", "rtc": "B", "nb_sms_recu_j": "1"},
    ] + list(extra)
    return cleaning.clean_contacts(_raw(spark, "marketing_contacts", rows))


def test_spine_collapses_repeats_and_drops_null_keys(spark):
    rows = {r["tiers_client"]: r for r in _spine(spark).collect()}
    assert set(rows) == {"0001", "0002"}
    assert rows["0001"]["label"] == 1 and rows["0002"]["cutoff"] is None


def test_contact_features_hand_computed(spark):
    got = {r["tiers_client"]: r for r in contact_features(_spine(spark), _contacts(spark)).collect()}
    a = got["0001"]
    assert (a["nb_campagnes"], a["nb_contacts_total"], a["nb_jours_cibles"], a["duree_ciblage_jours"]) == (2, 2, 2, 10)
    assert a["nb_sms_total"] == 2.0 and a["flag_canal_voice"] == 1
    b = got["0002"]  # NULL cutoff: no contact is before it
    assert (b["nb_campagnes"], b["nb_contacts_total"], b["duree_ciblage_jours"], b["nb_sms_total"]) == (0, 0, None, None)


def test_contacts_after_cutoff_change_nothing(spark):
    late = [{"id_tier": "0001", "periode_j": "01FEB2025:02:00:00", "flag": "VOICE", "rtc": "Z", "nb_sms_recu_j": "9"},
            {"id_tier": "0001", "periode_j": "05MAR2025:00:00:00", "flag": "SMS", "rtc": "Y", "nb_sms_recu_j": "9"}]
    before = sorted(map(tuple, contact_features(_spine(spark), _contacts(spark)).collect()))
    after = sorted(map(tuple, contact_features(_spine(spark), _contacts(spark, late)).collect()))
    assert before == after


def test_never_converted_ignores_null_keys(spark):
    raw = _raw(spark, "subscription_flags", [
        {"tiers_client": "a", "periode_trt": "012025", "flag_transfo": "0"},
        {"tiers_client": "b", "periode_trt": "012025", "flag_transfo": "0"},
        {"tiers_client": "b", "periode_trt": "022025", "flag_transfo": "1"},
        {"tiers_client": None, "periode_trt": "022025", "flag_transfo": "1"},
        {"tiers_client": "c", "periode_trt": "012026", "flag_transfo": "0"},
    ])
    assert [r[0] for r in panel.never_converted(raw).collect()] == ["a"]


def test_clean_tickets_rules(spark):
    raw = _raw(spark, "service_requests", [
        {"id_tiers_siebel": "1-A", "flag_copie": " O", "date_trt_extr": "01FEB2025:02:00:00", "date_creation": "01JAN2025:00:00:00"},
        {"id_tiers_siebel": "1-A", "flag_copie": "o", "date_trt_extr": "01FEB2025:02:00:00", "date_creation": "01JAN2025:00:00:00"},
        {"id_tiers_siebel": "1-A", "flag_copie": "O", "date_trt_extr": "01FEB2025:02:00:00", "date_creation": "03FEB2025:00:00:00"},
        {"id_tiers_siebel": "", "flag_copie": "O", "date_trt_extr": None, "date_creation": "03FEB2025:00:00:00"},
        {"id_tiers_siebel": None, "flag_copie": "O"},
    ])
    out = cleaning.clean_tickets(raw).collect()
    assert sorted(r["id_tiers_siebel"] for r in out) == ["", "1-A"]
