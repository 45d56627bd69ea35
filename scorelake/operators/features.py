"""Feature tables per customer and month (profile, contracts, tickets) and
the recoded and derived features of the mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from scorelake import config as C
from scorelake.functions.dates import elapsed_days, whole_years
from scorelake.functions.mathx import safe_ratio
from scorelake.functions.text import keyword_match, recode
from scorelake.operators.relational import latest_per_key

KEYS = ["tiers_client", "periode_trt"]


# --------------------------------------------------------------------------
# Profiles
# --------------------------------------------------------------------------

def current_profile(profiles: DataFrame) -> DataFrame:
    """One cleaned profile per (customer, period): latest relationship start
    (NULL last), then latest cutoff, then smallest CRM key (NULL last)."""
    return latest_per_key(profiles, KEYS, [("date_ent_relation", True, True), ("date_trt_extr", True, True),
                                           ("id_tiers_siebel", False, True)])


def profile_features(profiles: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Profile per customer and period with tenures in completed years and
    days since the last event, measured at ``as_of`` (default: the
    snapshot's own cutoff)."""
    p = current_profile(profiles)
    at = as_of if as_of is not None else F.col("date_trt_extr")
    return p.select(
        *KEYS, "id_tiers_siebel", *C.PROFILE_NUMBERS, "flag_eligible_md",
        "csp_mkt", "type_client", "civilite_client", "prem_produit", "dernier_evt",
        "canal_ent_relation",
        whole_years("date_ent_relation", at).alias("anciennete_annees"),
        whole_years("date_embauche", at).alias("anciennete_emploi"),
        elapsed_days("date_dernier_evt", at).alias("nb_jours_dernier_evt"))


# --------------------------------------------------------------------------
# Contracts
# --------------------------------------------------------------------------

def product_family(rule: str) -> Column:
    return keyword_match("produit_wfs", rule)


def product_mix_measures() -> list[Column]:
    """Flag, row count, sum and mean gross amount per product family."""
    out = []
    for fam, rule in C.PRODUCT_FAMILIES.items():
        hit = product_family(rule)
        amt = F.when(hit, F.col("mt_init_brut"))
        out += [F.max(F.when(hit, 1).otherwise(0)).cast("int").alias(f"flag_credit_{fam}"),
                F.count_if(hit).alias(f"nb_credits_{fam}"),
                F.sum(amt).alias(f"sum_mt_{fam}"),
                F.avg(amt).alias(f"avg_mt_{fam}")]
    return out


def product_mix(contracts: DataFrame) -> DataFrame:
    """Product-family measures per customer and period (families overlap;
    rows, not distinct contracts, are counted)."""
    cols = []
    for fam in ["auto", "equip", "perso", "renouvelable"]:
        cols += [f"flag_credit_{fam}", f"nb_credits_{fam}", f"sum_mt_{fam}", f"avg_mt_{fam}"]
    return contracts.groupBy(*KEYS).agg(*product_mix_measures()).select(*KEYS, *cols)


def any_row(condition: Column) -> Column:
    """1 if the condition holds for a row of the group, else 0."""
    return F.coalesce(F.bool_or(condition), F.lit(False)).cast("int")


def contract_measures() -> list[Column]:
    """What a group of contract rows comes to: how many contracts, means and totals of their
    numbers, flags of trouble, and how late or old they are."""
    def each(name: str, statistic, columns: list[str], zero: bool) -> list[Column]:
        return [statistic(F.coalesce(c, F.lit(0.0)) if zero else F.col(c)).alias(name + c.removesuffix("_ttc")) for c in columns]

    trouble = {"flag_impaye": F.col("nb_impaye") > 0, "flag_contentieux": F.col("mt_encours_ctx") > 0,
               "flag_prel_prelevement": keyword_match("type_prel_actuel", "PRELEVEMENT")}
    delays = {"moy_retard_echeance": ("date_ech_init", "date_ech_reel"), "moy_delai_extraction": ("date_mep", "date_trt_extr")}
    return [F.count_distinct("ie_affaire").alias("nb_credits"), F.count("date_entree_ctx").alias("nb_credits_ctx"),
            *each("moy_", F.avg, C.CONTRACT_MEANS, False), *each("moy_", F.avg, C.CONTRACT_MEANS_WITH_ZERO, True),
            *each("total_", F.sum, C.CONTRACT_TOTALS, True), *each("max_", F.max, C.CONTRACT_TOTALS[:1], True),
            *[any_row(found).alias(name) for name, found in trouble.items()],
            *[F.avg(elapsed_days(*dates)).alias(name) for name, dates in delays.items()]]


def mode_measures() -> list[Column]:
    """Most frequent acquisition channel, dealer network and asset type of a group; ties go
    to the smallest value, NULL and blank don't count."""
    return [F.mode(F.when(F.col(c) != "", F.col(c)), deterministic=True).alias(f"{c}_principal")
            for c in ("canal_prov", "code_reseau", "type_bien")]


def contract_modes(contracts: DataFrame) -> DataFrame:
    """The three modes per customer and period."""
    return contracts.groupBy(*KEYS).agg(*mode_measures())


def contract_features(contracts: DataFrame) -> DataFrame:
    """All contract measures, the product mix and the modes per customer and period, in one
    aggregation."""
    return contracts.groupBy(*KEYS).agg(*contract_measures(), *product_mix_measures(), *mode_measures())


# --------------------------------------------------------------------------
# Tickets
# --------------------------------------------------------------------------

def rule_flags(rules: list[tuple], any_order: bool = False) -> list[Column]:
    """A flag for each (name, column, rule); a rule is a keyword rule or a list of whole
    values in upper case."""
    return [any_row(F.upper(column).isin(rule) if isinstance(rule, list) else keyword_match(column, rule, any_order)).alias(name)
            for name, column, rule in rules]


def ticket_measures(number: Column, first_last: tuple[str, str], unfinished: str | None = None) -> list[Column]:
    """What every kind of ticket has: how many, first and last creation, and how many rows
    have no end yet."""
    first, last = first_last
    return [number, F.min("date_creation").alias(first), F.max("date_creation").alias(last),
            *[F.count_if(F.col("date_fin").isNull()).alias(name) for name in [unfinished] if name]]


def mean_age(where: Column | None = None) -> Column:
    """Mean days from creation to the snapshot, of the rows for which ``where`` holds."""
    age = elapsed_days("date_creation", "date_trt_extr")
    return F.avg(age if where is None else F.when(where, age))


def service_counts() -> list[Column]:
    """Rows, branches and contracts of service requests, their dates, and what is overdue."""
    return [*ticket_measures(F.count(F.lit(1)).alias("nb_sav"), ("date_premier_sav", "date_dernier_sav"), "nb_sav_non_clotures"),
            *[F.count_distinct(column).alias(name) for name, column in (("nb_agences", "agence_creation"), ("nb_affaires", "num_affaire"))],
            F.count_if(F.col("date_fin_theorique").isNull()).alias("nb_sav_sans_delai"),
            mean_age(F.col("date_fin").isNotNull()).alias("moy_duree_traitement"), *rule_flags(C.SERVICE_STATE_FLAGS)]


def complaint_counts() -> list[Column]:
    return ticket_measures(F.count_distinct("id_demande").alias("nb_reclamations"), ("date_premiere_recla", "date_derniere_recla"),
                           "nb_recla_non_clotures")


def inquiry_counts() -> list[Column]:
    return ticket_measures(F.count_distinct("id_demande").alias("nb_demandes"), ("date_premiere_demande", "date_derniere_demande"))


def service_measures() -> list[Column]:
    """Service-request measures of a group of ticket rows."""
    return [*service_counts(), *rule_flags(C.SERVICE_FLAGS), mean_age().alias("moy_delai_extraction")]


def complaint_measures() -> list[Column]:
    """Complaint measures of a group of ticket rows."""
    return [*complaint_counts(), *rule_flags(C.COMPLAINT_FLAGS), mean_age().alias("moy_delai_extraction")]


def inquiry_measures() -> list[Column]:
    """Information-request measures of a group of ticket rows."""
    return [*inquiry_counts(), *rule_flags(C.INQUIRY_FLAGS), mean_age().alias("moy_delai_extraction")]


def service_features(service: DataFrame) -> DataFrame:
    """Per CRM key over all service snapshots."""
    return service.groupBy("id_tiers_siebel").agg(*service_measures())


def complaint_features(complaints: DataFrame) -> DataFrame:
    """Per CRM key over all complaint snapshots."""
    return complaints.groupBy("id_tiers_siebel").agg(*complaint_measures())


def inquiry_features(inquiries: DataFrame) -> DataFrame:
    """Per CRM key over all information-request snapshots."""
    return inquiries.groupBy("id_tiers_siebel").agg(*inquiry_measures())


def ticket_features_by_period(service: DataFrame, complaints: DataFrame,
                              inquiries: DataFrame) -> DataFrame:
    """Lake form: per CRM key and period, keyword pairs matched in either
    order, with the lake's own flag lists; the three kinds are joined on
    (CRM key, period)."""
    own = ["id_tiers_siebel", "periode_trt"]
    kinds = [(service, service_counts(), C.LAKE_SERVICE_FLAGS), (complaints, complaint_counts(), C.LAKE_COMPLAINT_FLAGS),
             (inquiries, inquiry_counts(), C.LAKE_INQUIRY_FLAGS)]
    sv, rc, di = (rows.groupBy(*own).agg(*counts, *rule_flags(flags, any_order=True)) for rows, counts, flags in kinds)
    shared = {c: f"dem_{c}" for c in di.columns if c in sv.columns and c not in own} | {"flag_sav": "dem_flag_sav"}
    return sv.join(rc, own, "full").join(di.withColumnsRenamed(shared), own, "full")


def crm_key_per_row(spine: DataFrame, profiles: DataFrame) -> DataFrame:
    """CRM key of each spine row: the customer-period's profile with latest
    relationship start (NULL last), then latest cutoff, then smallest key."""
    p = latest_per_key(profiles.select(*KEYS, "id_tiers_siebel", "date_ent_relation", "date_trt_extr"),
                       KEYS, [("date_ent_relation", True, True), ("date_trt_extr", True, True),
                              ("id_tiers_siebel", False, True)])
    return spine.join(p.select(*KEYS, "id_tiers_siebel"), KEYS, "left")


def tickets_as_of(spine_keyed: DataFrame, tickets: DataFrame, created_before: bool = False) -> DataFrame:
    """Ticket rows known at each spine row's cutoff: same CRM key, snapshot
    and creation no later than the cutoff (with ``created_before``, creation
    strictly before it), and for each ticket only the rows of its latest such
    snapshot.  Later snapshots change nothing."""
    s = spine_keyed.filter(F.col("id_tiers_siebel").isNotNull()) \
        .select(*KEYS, "cutoff", F.col("id_tiers_siebel").alias("__crm"))
    t = tickets.withColumn("__ticket", F.trim("id_demande")).withColumnRenamed("periode_trt", "__snapshot")
    created = t["date_creation"] < s["cutoff"] if created_before else t["date_creation"] <= s["cutoff"]
    cond = (s["__crm"] == t["id_tiers_siebel"]) & (t["date_trt_extr"] <= s["cutoff"]) & created
    j = s.join(t, cond, "inner")
    latest = F.max("date_trt_extr").over(Window.partitionBy(*KEYS, "__ticket"))
    return j.withColumn("__latest", latest).filter(F.col("date_trt_extr") == F.col("__latest")) \
        .drop("__latest", "__crm")


def service_features_as_of(spine_keyed: DataFrame, service: DataFrame) -> DataFrame:
    """Leak-free service counts per spine row: tickets, open backlog (end
    missing or after the cutoff) and days since the latest request."""
    rows = tickets_as_of(spine_keyed, service)
    open_row = F.col("date_fin").isNull() | (F.col("date_fin") > F.col("cutoff"))
    per_ticket = rows.groupBy(*KEYS, "cutoff", "__ticket").agg(
        F.max(F.when(open_row, 1).otherwise(0)).alias("__open"),
        F.max("date_creation").alias("__created"))
    agg = per_ticket.groupBy(*KEYS, "cutoff").agg(
        F.count(F.lit(1)).alias("n_sav"), F.sum("__open").alias("n_open"),
        F.max("__created").alias("__last")) \
        .withColumn("recence_sav", elapsed_days("__last", "cutoff")).drop("cutoff", "__last")
    return spine_keyed.select(*KEYS).join(agg, KEYS, "left").select(
        *KEYS, F.coalesce("n_sav", F.lit(0)).cast("long").alias("n_sav"),
        F.coalesce("n_open", F.lit(0)).cast("long").alias("n_open"),
        F.col("recence_sav").cast("long"))


def last_ticket_dates(tickets: DataFrame, name: str) -> DataFrame:
    """Latest creation time per CRM key over all snapshots."""
    return tickets.groupBy("id_tiers_siebel").agg(F.max("date_creation").alias(name))


def recency(last: Column, cutoff: Column) -> Column:
    """Whole days from the last ticket to the cutoff; NULL if none or
    after the cutoff."""
    return F.when(last.isNotNull() & (last <= cutoff), elapsed_days(last, cutoff))


# --------------------------------------------------------------------------
# Recoded and derived features
# --------------------------------------------------------------------------

def segment_columns() -> list[Column]:
    """Title, first product, last event and dealer network groups, and the
    active acquisition channel flag."""
    return [
        recode("civilite_client", C.TITLE_GROUPS, C.UNKNOWN, "PERSONNE_MORALE").alias("groupe_civilite"),
        recode("prem_produit", C.FIRST_PRODUCT_GROUPS, C.UNKNOWN, "AUTRES_PRODUITS").alias("groupe_produit"),
        recode("dernier_evt", C.LAST_EVENT_GROUPS, C.UNKNOWN, "AUTRE_EVT").alias("groupe_dernier_evt"),
        F.when(F.col("canal_prov_principal").isin(C.ACTIVE_CHANNELS), 1).otherwise(0).alias("flag_canal_actif"),
        recode("code_reseau_principal", C.NETWORK_GROUPS, C.UNKNOWN, "AUTRES").alias("groupe_reseau"),
    ]


def segment_groups(profile_feats: DataFrame, modes: DataFrame) -> DataFrame:
    """Segment groups per customer and period from the profile and the
    contract modes."""
    j = profile_feats.select(*KEYS, "civilite_client", "prem_produit", "dernier_evt") \
        .join(modes, KEYS, "full")
    return j.select(*KEYS, *segment_columns())


def risk_columns(income="revenu_mensuel", tenure="anciennete_annees") -> list[Column]:
    """Debt ratio, 0-3 risk score, share of capital owed, new-customer flag."""
    return [
        F.when(F.col("nb_credits").isNotNull(), safe_ratio("moy_mensualite", income, 4)).alias("taux_endettement"),
        (F.coalesce("flag_impaye", F.lit(0)) + F.coalesce("flag_recouvrement", F.lit(0))
         + F.coalesce("flag_contentieux", F.lit(0))).cast("int").alias("score_risque"),
        safe_ratio("moy_mt_cap_rest", "moy_mt_init_brut", 4).alias("ratio_remboursement"),
        F.when(F.col(tenure).isNull(), F.lit(None)).when(F.col(tenure) < 2, 1).otherwise(0)
        .cast("int").alias("flag_nouveau_client"),
    ]
