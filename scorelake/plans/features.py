"""Feature jobs: per-source feature tables, the flagship feature mart and
its lake variant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from scorelake import config as C
from scorelake.functions.dates import calendar_days, fractional_years
from scorelake.functions.mathx import indicator_columns
from scorelake.operators import cleaning
from scorelake.operators import features as G
from scorelake.operators.contacts import contact_features as _contact_features
from scorelake.operators.contacts import contact_lifetime as _contact_lifetime
from scorelake.operators.relational import latest_per_key
from scorelake.plans.cleaning import mart_quality_gate, passes
from scorelake.plans.inputs import Panel
from scorelake.session import checkpoint_dir, folder_path
from scorelake.sources.writers import store_table

KEYS = G.KEYS


def profile_features(spark: SparkSession, root: str) -> DataFrame:
    """One profile per customer and period with tenures at its cutoff."""
    return G.profile_features(Panel(spark, root).profiles())


def contract_features(spark: SparkSession, root: str) -> DataFrame:
    """Contract measures, product mix and modes per customer and period."""
    return G.contract_features(Panel(spark, root).contracts())


def product_mix(spark: SparkSession, root: str) -> DataFrame:
    """Product-family measures per customer and period."""
    return G.product_mix(Panel(spark, root).contracts())


def contract_modes(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent channel, network and asset type per customer and period."""
    return G.contract_modes(Panel(spark, root).contracts())


def contact_features(spark: SparkSession, root: str) -> DataFrame:
    """Marketing exposure of each spine row before its cutoff."""
    p = Panel(spark, root)
    return _contact_features(p.spine(), p.contacts())


def contact_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime marketing exposure per customer."""
    return _contact_lifetime(Panel(spark, root).contacts())


def service_features(spark: SparkSession, root: str) -> DataFrame:
    """Service-request features per CRM key over all snapshots."""
    return G.service_features(Panel(spark, root).service())


def complaint_features(spark: SparkSession, root: str) -> DataFrame:
    """Complaint features per CRM key over all snapshots."""
    return G.complaint_features(Panel(spark, root).complaints())


def inquiry_features(spark: SparkSession, root: str) -> DataFrame:
    """Information-request features per CRM key over all snapshots."""
    return G.inquiry_features(Panel(spark, root).inquiries())


def ticket_features_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Lake ticket features per CRM key and period."""
    p = Panel(spark, root)
    return G.ticket_features_by_period(p.service(), p.complaints(), p.inquiries())


def segment_groups(spark: SparkSession, root: str) -> DataFrame:
    """Segment groups per customer and period."""
    p = Panel(spark, root)
    return G.segment_groups(G.profile_features(p.profiles()), G.contract_modes(p.contracts()))


def _keyed_spine(p: Panel) -> DataFrame:
    return G.crm_key_per_row(p.spine(), cleaning.typed_profiles(p.raw("customer_profiles")))


def risk_features(spark: SparkSession, root: str) -> DataFrame:
    """Debt ratio, risk score, capital share and new-customer flag per
    spine row."""
    p = Panel(spark, root)
    sp = p.spine()
    # What is left of a tie goes by the remaining columns in turn: CRM key, age, income.
    prof = latest_per_key(p.profiles().select(*KEYS, "id_tiers_siebel", "age_client", "revenu_mensuel", "date_ent_relation",
                                              "date_trt_extr"), KEYS, [("date_ent_relation", True, True), ("date_trt_extr", True, True)])
    con = p.contracts().groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("nb_credits"),
        F.avg(F.coalesce("mensualite", F.lit(0.0))).alias("moy_mensualite"),
        F.avg("mt_cap_rest").alias("moy_mt_cap_rest"), F.avg("mt_init_brut").alias("moy_mt_init_brut"),
        F.max(F.when(F.col("nb_impaye") > 0, 1).otherwise(0)).alias("flag_impaye"),
        F.max(F.when(F.col("mt_encours_ctx") > 0, 1).otherwise(0)).alias("flag_contentieux"))
    raw_sv = p.raw("service_requests")
    recov = (raw_sv.filter(F.col("id_tiers_siebel").isNotNull() & cleaning.valid_copy()
                           & G.keyword_match("categorie", "RECOUVREMENT"))
             .select("id_tiers_siebel").distinct().withColumn("flag_recouvrement", F.lit(1)))
    j = (sp.join(prof.select(*KEYS, "id_tiers_siebel", "revenu_mensuel", "date_ent_relation"), KEYS, "left")
         .join(con, KEYS, "left").join(recov, "id_tiers_siebel", "left")
         .withColumn("__tenure", G.whole_years("date_ent_relation", "cutoff")))
    return j.select(*KEYS, *G.risk_columns(tenure="__tenure"))


def recency_features(spark: SparkSession, root: str) -> DataFrame:
    """Days since the last service request, complaint and inquiry of each
    spine row's CRM key."""
    p = Panel(spark, root)
    ks = _keyed_spine(p)
    for tickets, name in [(p.service(), "sav"), (p.complaints(), "recla"), (p.inquiries(), "demande")]:
        ks = ks.join(G.last_ticket_dates(tickets, "__last_" + name), "id_tiers_siebel", "left")
    return ks.select(*KEYS, *[G.recency(F.col("__last_" + n), F.col("cutoff")).cast("long").alias("recence_" + n)
                              for n in ["sav", "recla", "demande"]])


def service_features_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Leak-free service counts per spine row, from every valid copy known
    at the row's cutoff."""
    p = Panel(spark, root)
    return G.service_features_as_of(_keyed_spine(p), cleaning.valid_ticket_copies(p.raw("service_requests")))


# --------------------------------------------------------------------------
# Feature mart
# --------------------------------------------------------------------------

_SERVICE_RENAMES = {"nb_agences": "sav_nb_agences", "nb_affaires": "sav_nb_affaires",
                    "flag_cloture": "sav_flag_cloture", "flag_situation_credit": "sav_flag_situation_credit",
                    "flag_report_echeance": "sav_flag_report_echeance", "flag_canal_tel": "sav_flag_canal_tel",
                    "moy_duree_traitement": "sav_moy_duree_traitement",
                    "moy_delai_extraction": "sav_moy_delai_extraction"}
_INQUIRY_RENAMES = {"flag_sav": "dem_flag_sav", "flag_report_echeance": "dem_flag_report_echeance",
                    "moy_delai_extraction": "dem_moy_delai_extraction"}


def _renamed(df: DataFrame, renames: dict, drop=()) -> DataFrame:
    return df.select([F.col(c).alias(renames.get(c, c)) for c in df.columns if c not in drop])


def ticket_block(keyed_spine: DataFrame, service: DataFrame, complaints: DataFrame,
                 inquiries: DataFrame, scope: str = "as_of") -> DataFrame:
    """Ticket features of each spine row.

    ``as_of`` (default) uses each ticket's latest snapshot known at the
    row's cutoff; ``lifetime`` uses every snapshot of the CRM key, later
    months included (it leaks the future and is kept for comparison).
    """
    if scope == "lifetime":
        blocks = [G.service_features(service), G.complaint_features(complaints),
                  G.inquiry_features(inquiries)]
        on = "id_tiers_siebel"
        base = keyed_spine.select(*KEYS, "id_tiers_siebel")
    elif scope == "as_of":
        blocks = [tickets_per_row(keyed_spine, t, m) for t, m in
                  [(service, G.service_measures()), (complaints, G.complaint_measures()),
                   (inquiries, G.inquiry_measures())]]
        on = KEYS
        base = keyed_spine.select(*KEYS)
    else:
        raise ValueError(f"unknown ticket scope: {scope}")
    sv, rc, di = blocks
    sv = _renamed(sv, _SERVICE_RENAMES)
    rc = _renamed(rc, {"moy_delai_extraction": "rc_moy_delai_extraction"})
    di = _renamed(di, _INQUIRY_RENAMES)
    return base.join(sv, on, "left").join(rc, on, "left").join(di, on, "left")


def tickets_per_row(keyed_spine: DataFrame, tickets: DataFrame, measures) -> DataFrame:
    rows = G.tickets_as_of(keyed_spine, tickets, created_before=True)
    return rows.groupBy(*KEYS).agg(*measures)


MART_PROFILE = ["age_client", "revenu_mensuel", "nbr_enfant", "charges_clie", "mensualite_loyer",
                "flag_eligible_md", "anciennete_annees", "anciennete_emploi", "nb_jours_dernier_evt",
                "csp_mkt", "type_client"]


def materialize(df: DataFrame, keys: list[str]) -> DataFrame:
    """Compute ``df`` once, hash-partitioned on ``keys``, and cut its
    lineage with a reliable checkpoint in the shared checkpoint folder (the
    partitioning is kept, so joins on ``keys`` do not shuffle it again)."""
    checkpoint_dir(df.sparkSession)
    return df.repartition(*keys).checkpoint(eager=True)


def build_feature_mart(p: Panel, scope: str = "as_of") -> DataFrame:
    """The flagship feature table: one row per spine row (customer, month).

    Customer-keyed blocks (profile, contracts, contacts) join on
    (customer, period); ticket blocks are reached through each row's CRM
    key.  All blocks are aggregated before they are joined, so every join is
    one-to-one on the spine.
    """
    # The spine and its CRM keys feed every block: materialise them once,
    # hash-partitioned on the join keys, instead of re-deriving them per block.
    sp = materialize(p.spine(), KEYS)
    profiles = p.profiles()
    prof = G.profile_features(profiles)
    contracts = p.contracts()
    con = G.contract_features(contracts).withColumnRenamed("moy_delai_extraction", "aff_moy_delai_extraction")
    cont = _contact_features(sp, p.contacts())
    keyed = materialize(G.crm_key_per_row(sp, cleaning.typed_profiles(p.raw("customer_profiles"))), KEYS)
    tick = ticket_block(keyed, p.service(), p.complaints(), p.inquiries(), scope)
    base = sp.select(*KEYS, F.when(F.col("periode_trt") == C.SCORE_PERIOD, 1).otherwise(0)
                     .alias("is_prediction_period"), F.col("label").alias("flag_transfo"),
                     F.col("cutoff").alias("date_trt_extr_global"))
    j = (base.join(prof, KEYS, "left").join(con, KEYS, "left").join(cont, KEYS, "left")
         .join(tick.drop("id_tiers_siebel"), KEYS, "left"))
    cutoff = F.col("date_trt_extr_global")
    recency = [G.recency(F.col("date_dernier_sav"), cutoff).cast("long").alias("recence_sav"),
               G.recency(F.col("date_derniere_recla"), cutoff).cast("long").alias("recence_recla"),
               G.recency(F.col("date_derniere_demande"), cutoff).cast("long").alias("recence_demande")]
    con_cols = [c for c in con.columns if c not in KEYS and not c.endswith("_principal")]
    tick_cols = [c for c in tick.columns if c not in KEYS and c != "id_tiers_siebel"
                 and not c.startswith("date_")]
    cont_cols = [c for c in cont.columns if c not in KEYS]
    return j.select(*KEYS, "is_prediction_period", "flag_transfo", "date_trt_extr_global",
                    *MART_PROFILE, *G.segment_columns(), *con_cols, *cont_cols, *tick_cols,
                    *G.risk_columns(), *recency)


def feature_mart(spark: SparkSession, root: str) -> DataFrame:
    """Build the feature mart, store it partitioned by period, and return
    the stored table.  If the label table fails its checks, the stored mart
    stays as it was and the new rows are returned unstored."""
    mart = build_feature_mart(Panel(spark, root))
    if not passes(mart_quality_gate(spark, root)):
        return mart
    path = folder_path(spark, root, "layers", "feature_mart")
    return store_table(mart, path, partition_by=["periode_trt"])


# --------------------------------------------------------------------------
# Lake mart
# --------------------------------------------------------------------------

def build_lake_mart(p: Panel) -> DataFrame:
    """Lake variant: calendar-day tenures in fractional years, job and
    first-product indicators, lifetime contacts, per-period ticket features
    reached through the profile's CRM key, five counts filled with 0."""
    sp = p.spine()
    prof = G.current_profile(p.profiles())
    at = F.col("date_trt_extr")
    prof = prof.select(
        *KEYS, "id_tiers_siebel", *C.PROFILE_NUMBERS, "flag_eligible_md", "csp_mkt", "prem_produit",
        fractional_years("date_ent_relation", at).alias("anciennete_annees"),
        fractional_years("date_embauche", at).alias("anciennete_emploi"),
        calendar_days("date_dernier_evt", at).cast("double").alias("nb_jours_dernier_evt"),
        *indicator_columns(F.upper("csp_mkt"), C.JOB_CLASSES, "csp_"),
        *indicator_columns(F.upper("prem_produit"), C.FIRST_PRODUCTS, "prod_"))
    con = p.contracts().groupBy(*KEYS).agg(*G.contract_measures(), *G.mode_measures())
    life = _contact_lifetime(p.contacts(), with_days=True).select(
        F.col("n_contact_days").alias("nb_jours_cibles"), F.col("contact_span_days").alias("duree_ciblage_jours"),
        "tiers_client", F.col("n_campaigns").alias("nb_campagnes"),
        F.col("n_contacts").alias("nb_contacts_total"), "nb_sms_total", "nb_sms_failed",
        "nb_voice_total", "nb_voice_failed", F.col("flag_voice").alias("flag_canal_voice"))
    tick = G.ticket_features_by_period(p.service(), p.complaints(), p.inquiries())
    j = (sp.select(*KEYS, F.col("label").alias("flag_transfo"), F.col("cutoff").alias("date_trt_extr"),
                   F.when(F.col("periode_trt") == C.SCORE_PERIOD, 1).otherwise(0).alias("is_prediction_period"))
         .join(prof, KEYS, "left").join(con, KEYS, "left").join(life, "tiers_client", "left")
         .join(tick, ["id_tiers_siebel", "periode_trt"], "left"))
    fill = ["nb_sav", "nb_reclamations", "nb_demandes", "nb_credits", "nb_campagnes"]
    return j.select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in fill else F.col(c)
                      for c in j.columns]).drop("csp_mkt", "prem_produit")


def lake_gold_mart(spark: SparkSession, root: str) -> DataFrame:
    """Build the lake mart, store it partitioned by the scoring flag and
    return the stored table."""
    mart = build_lake_mart(Panel(spark, root))
    path = folder_path(spark, root, "layers", "lake_gold_mart")
    return store_table(mart, path, partition_by=["is_prediction_period"])


def latest_contract(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's newest contract with its key numbers and the
    customer's ever-subscribed label (inner join)."""
    p = Panel(spark, root)
    c = latest_per_key(p.contracts(), ["tiers_client"],
                       [("date_mep", True, True), ("date_trt_extr", True, True), ("ie_affaire", False, True)])
    cols = ["mt_init_brut", "mt_cap_rest", "taux_credit", "mensualite", "duree_initiale", "nbr_ech_rest",
            "nb_impaye", "solde_impaye"]
    return (c.select("tiers_client", "ie_affaire", *cols).join(p.ever_labels(), "tiers_client", "inner")
            .select("tiers_client", "ie_affaire", *cols, F.col("ever_label").cast("int")))
