"""Cleaning of the raw panel tables into typed tables.

Each cleaner is a single projection plus filter over the raw scan, so Spark
prunes unread columns and pushes the NULL-key filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from scorelake import config as C
from scorelake.functions.parse import blank_to_null, parse_int, parse_number, parse_timestamp


def normalize_columns(df: DataFrame, renames: dict[str, str] | None = None,
                      keep: list[str] | None = None) -> DataFrame:
    """Select columns, lower-case their names and apply renames."""
    renames = {k.lower(): v for k, v in (renames or {}).items()}
    cols = keep if keep is not None else df.columns
    return df.select([F.col(c).alias(renames.get(c.lower(), c.lower())) for c in cols])


def require_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop rows with a NULL key; blank keys survive."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond)


def valid_copy(col: str = "flag_copie") -> Column:
    """A ticket row is the valid copy when its trimmed flag is exactly 'O'."""
    return F.coalesce(F.trim(F.col(col)) == "O", F.lit(False))


def keep_valid_copies(df: DataFrame, col: str = "flag_copie") -> DataFrame:
    """Keep rows whose copy flag is 'O' after trimming (case-sensitive)."""
    return df.filter(valid_copy(col))


def coherent_dates(event: Column, cutoff: Column) -> Column:
    """Keep-condition: either time NULL, or the event not after the cutoff."""
    return event.isNull() | cutoff.isNull() | (cutoff >= event)


# Plausible bounds of the extracts' numbers, inclusive.
PLAUSIBLE_BOUNDS = {
    "customer_profiles": {"age_client": (18, 100), "revenu_mensuel": (1, 100_000)},
    "credit_contracts": {"taux_credit": (0, 50), "mt_init_brut": (1_000, 500_000), "mensualite": (100, 20_000)},
}


def value_check(column: str, low: float, high: float) -> Column:
    """What a raw text is as a number: missing, unreadable, outside its bounds or plausible."""
    number = parse_number(column)
    return (F.when(blank_to_null(column).isNull(), "missing").when(number.isNull(), "unreadable")
            .when(number.between(low, high), "plausible").otherwise("outside"))


def filter_values(df: DataFrame, col: str, keep=None, exclude=None) -> DataFrame:
    """IN / NOT IN filters; NULL passes neither."""
    out = df
    if keep is not None:
        out = out.filter(F.col(col).isin(list(keep)))
    if exclude is not None:
        out = out.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(exclude)))
    return out


def complete_cases(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows with a missing value in any of ``cols``."""
    return df.na.drop(how="any", subset=cols)


def drop_features(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop columns; absent names are ignored."""
    present = [n for n in names if n in df.columns]
    return df.drop(*present)


def clean_spine(raw: DataFrame, score_period: str = C.SCORE_PERIOD) -> DataFrame:
    """Label table: customer and period required, integer label, parsed
    cutoff, and a 0/1 flag for the month to score."""
    period = F.trim("periode_trt")
    return (raw.filter(F.col("tiers_client").isNotNull() & F.col("periode_trt").isNotNull())
            .select(F.col("tiers_client"),
                    period.alias("periode_trt"),
                    parse_timestamp("date_trt_extr").alias("date_trt_extr"),
                    parse_int("flag_transfo").alias("flag_transfo"),
                    F.when(period == score_period, 1).otherwise(0).alias("is_prediction_period")))


def clean_profiles(raw: DataFrame) -> DataFrame:
    """Profile snapshots: five numbers, eligibility 0/1, nine trimmed
    categories and four parsed times; drops rows whose relationship starts
    after the snapshot's cutoff."""
    cutoff = parse_timestamp("date_trt_extr")
    start = parse_timestamp("date_ent_relation")
    return (raw.filter(F.col("tiers_client").isNotNull() & coherent_dates(start, cutoff))
            .select(F.col("tiers_client"), F.col("id_tiers_siebel"),
                    F.trim("periode_trt").alias("periode_trt"),
                    cutoff.alias("date_trt_extr"),
                    *[parse_number(c).alias(c) for c in C.PROFILE_NUMBERS],
                    eligibility_flag("flag_eligible_md").alias("flag_eligible_md"),
                    *[F.trim(c).alias(c) for c in C.PROFILE_CATEGORIES],
                    start.alias("date_ent_relation"),
                    parse_timestamp("date_dernier_evt").alias("date_dernier_evt"),
                    parse_timestamp("date_embauche").alias("date_embauche")))


def eligibility_flag(c) -> Column:
    """'O' -> 1, 'N' -> 0 (trimmed, upper-cased); anything else NULL."""
    t = F.upper(F.trim(F.col(c) if isinstance(c, str) else c))
    return F.when(t == "O", 1).when(t == "N", 0).cast("int")


def clean_contracts(raw: DataFrame) -> DataFrame:
    """Contract snapshots: 21 numbers, nine trimmed categories and six parsed
    times; drops rows snapshotted before the contract's start."""
    cutoff = parse_timestamp("date_trt_extr")
    start = parse_timestamp("date_mep")
    return (raw.filter(F.col("tiers_client").isNotNull() & coherent_dates(start, cutoff))
            .select(F.col("tiers_client"), F.trim("ie_affaire").alias("ie_affaire"),
                    F.trim("periode_trt").alias("periode_trt"),
                    cutoff.alias("date_trt_extr"),
                    *[parse_number(c).alias(c) for c in C.CONTRACT_NUMBERS],
                    *[F.trim(c).alias(c) for c in C.CONTRACT_CATEGORIES],
                    start.alias("date_mep"),
                    *[parse_timestamp(c).alias(c) for c in C.CONTRACT_TIMES[2:]]))


def clean_contacts(raw: DataFrame) -> DataFrame:
    """Marketing contacts: customer key renamed, contact time and seven
    counters parsed, channel and campaign trimmed; no date filter."""
    return (raw.filter(F.col("id_tier").isNotNull())
            .select(F.col("id_tier").alias("tiers_client"),
                    parse_timestamp("periode_j").alias("contact_ts"),
                    *[parse_number(c).alias(c) for c in C.CONTACT_COUNTERS],
                    F.trim("flag").alias("flag_canal"),
                    F.trim("rtc").alias("rtc"),
                    F.col("insert_date")))


_TICKET_TEXT = ["id_lancement", "periode_trt", "id_demande", "num_affaire", "tiers_societe",
                "agence_creation", "src", "categorie", "sous_categorie", "statut_demande", "canal"]
_TICKET_TIMES = ["date_creation", "date_fin", "date_fin_theorique"]


def clean_tickets(raw: DataFrame) -> DataFrame:
    """Shared ticket cleaner: CRM key required, valid copies only, created by
    the snapshot's cutoff; text trimmed and times parsed.  Works for service
    requests, complaints and inquiries (absent columns are skipped)."""
    cutoff = parse_timestamp("date_trt_extr")
    created = parse_timestamp("date_creation")
    cols = set(raw.columns)
    out = []
    for c in ["id_lancement", "id_tiers_siebel", "periode_trt", "date_trt_extr", "id_demande",
              "num_affaire", "tiers_societe", "agence_creation", "src", "categorie",
              "sous_categorie", "statut_demande", "canal"] + _TICKET_TIMES:
        if c not in cols:
            continue
        if c == "id_tiers_siebel":
            out.append(F.col(c))
        elif c == "date_trt_extr":
            out.append(cutoff.alias(c))
        elif c in _TICKET_TIMES:
            out.append(parse_timestamp(c).alias(c))
        else:
            out.append(F.trim(c).alias(c))
    return (raw.filter(F.col("id_tiers_siebel").isNotNull() & valid_copy()
                       & coherent_dates(created, cutoff))
            .select(out))


def valid_ticket_copies(raw: DataFrame) -> DataFrame:
    """Valid copies with a CRM key, typed like :func:`clean_tickets` but
    without the created-by-cutoff rule (point-in-time jobs apply their own
    time conditions)."""
    order = [c for c in ["id_lancement", "id_tiers_siebel", "periode_trt", "date_trt_extr", "id_demande",
                         "num_affaire", "tiers_societe", "agence_creation", "src", "categorie", "sous_categorie",
                         "statut_demande", "canal"] + _TICKET_TIMES if c in raw.columns]
    return (raw.filter(F.col("id_tiers_siebel").isNotNull() & valid_copy())
            .select(*[_typed_ticket_column(c) for c in order]))


def _typed_ticket_column(c: str) -> Column:
    if c == "id_tiers_siebel":
        return F.col(c)
    if c == "date_trt_extr" or c in _TICKET_TIMES:
        return parse_timestamp(c).alias(c)
    return F.trim(c).alias(c)


clean_service = clean_tickets
clean_complaints = clean_tickets
clean_inquiries = clean_tickets


def typed_profiles(raw: DataFrame) -> DataFrame:
    """Profile rows with a customer, typed like :func:`clean_profiles` but
    without the relationship-start filter (used to resolve CRM keys)."""
    return (raw.filter(F.col("tiers_client").isNotNull())
            .select(F.col("tiers_client"), F.col("id_tiers_siebel"),
                    F.trim("periode_trt").alias("periode_trt"),
                    parse_timestamp("date_trt_extr").alias("date_trt_extr"),
                    *[parse_number(c).alias(c) for c in C.PROFILE_NUMBERS],
                    eligibility_flag("flag_eligible_md").alias("flag_eligible_md"),
                    *[F.trim(c).alias(c) for c in C.PROFILE_CATEGORIES],
                    parse_timestamp("date_ent_relation").alias("date_ent_relation"),
                    parse_timestamp("date_dernier_evt").alias("date_dernier_evt"),
                    parse_timestamp("date_embauche").alias("date_embauche")))
