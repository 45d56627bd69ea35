"""Feature screening jobs: per-customer candidate tables and the tests of
each candidate against the ever-subscribed label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from scorelake import config as C
from scorelake.functions.dates import elapsed_days, whole_years
from scorelake.functions.text import keyword_match
from scorelake.operators import cleaning, screening as T
from scorelake.operators.contacts import contact_lifetime
from scorelake.operators.panel import crm_bridge
from scorelake.operators.relational import group_modes, latest_per_key
from scorelake.operators.ranking import exact_quantiles
from scorelake.plans.inputs import Panel
from scorelake.session import checkpoint_dir

NUMERIC = C.PROFILE_NUMBERS
CATEGORICAL = ["csp_mkt", "secteur_activite", "civilite_client", "prem_produit", "type_client", "dernier_evt"]
PROFILE_CATEGORIES = CATEGORICAL + ["canal_ent_relation", "activite_profession", "type_prel_prioritaire"]
CONTRACT_MODES = {c: f"ct_{c}_principal" for c in ("canal_prov", "code_reseau", "type_prel_init", "type_bien", "marque_bien")}
CANDIDATE_CATEGORIES = [*PROFILE_CATEGORIES, *CONTRACT_MODES.values()]


def screening_rows(p: Panel) -> DataFrame:
    """One row per customer with a non-NULL ever label and a profile, from
    its newest profile (latest cutoff, then latest relationship start, then
    smallest CRM key)."""
    prof = latest_per_key(cleaning.typed_profiles(p.raw("customer_profiles")), ["tiers_client"],
                          [("date_trt_extr", True, True), ("date_ent_relation", True, True),
                           ("id_tiers_siebel", False, True)])
    return prof.join(p.ever_labels(), "tiers_client", "inner")


def _numeric_long(spark, root):
    return T.to_long(screening_rows(Panel(spark, root)), NUMERIC)


def t_test_screen(spark: SparkSession, root: str) -> DataFrame:
    """Pooled-variance t test per numeric profile feature."""
    return T.t_test(_numeric_long(spark, root))


def mann_whitney_screen(spark: SparkSession, root: str) -> DataFrame:
    """Mann-Whitney test per numeric profile feature."""
    return T.mann_whitney(_numeric_long(spark, root))


def normality_screen(spark: SparkSession, root: str) -> DataFrame:
    """Shapiro-Wilk on up to 500 sampled values per numeric feature."""
    rows = screening_rows(Panel(spark, root))
    long = rows.select("tiers_client", F.col("ever_label").alias("label"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in NUMERIC])))
    return T.normality(long, n=500, seed=42)


def _categorical_long(spark, root):
    return T.to_long(screening_rows(Panel(spark, root)), CATEGORICAL, cast=None)


def chi_square_screen(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square test per categorical profile feature."""
    return T.chi_square(_categorical_long(spark, root))


def cramers_v_screen(spark: SparkSession, root: str) -> DataFrame:
    """Cramér's V per categorical profile feature."""
    return T.cramers_v(T.chi_square(_categorical_long(spark, root)))


def point_biserial_screen(spark: SparkSession, root: str) -> DataFrame:
    """Point-biserial r per numeric feature after median filling."""
    return T.point_biserial(_numeric_long(spark, root), fill="median")


def missingness_bias(spark: SparkSession, root: str) -> DataFrame:
    """Does missingness of each profile number depend on the label?"""
    return T.missingness_bias(_numeric_long(spark, root))


def missing_indicator_test(spark: SparkSession, root: str) -> DataFrame:
    """Is-NULL indicators of profile numbers tested as predictors."""
    return T.missing_indicator(_numeric_long(spark, root))


# --------------------------------------------------------------------------
# Candidates from all six sources
# --------------------------------------------------------------------------

def _flag(condition, name: str):
    return F.max(F.when(condition, 1).otherwise(0)).alias(name)


def _ticket_flags(rules: list[tuple]) -> list:
    return [_flag(keyword_match(col, rule) if isinstance(rule, str) else F.upper(col).isin(rule), name)
            for name, col, rule in rules]


def numeric_candidates(lineage: dict[str, str]) -> list[str]:
    return [c for c in lineage if c not in CANDIDATE_CATEGORIES]


def build_candidates(p: Panel) -> tuple[DataFrame, dict[str, str]]:
    """Per-customer candidate features of the six sources, with the
    ever-subscribed label; returns the table and feature -> source."""
    rows = screening_rows(p)
    at = F.col("date_trt_extr")
    prof = rows.select("tiers_client", "ever_label", "id_tiers_siebel", *NUMERIC, "flag_eligible_md", *PROFILE_CATEGORIES,
                       whole_years("date_ent_relation", at).alias("anciennete_annees"),
                       whole_years("date_embauche", at).alias("anciennete_emploi"),
                       elapsed_days("date_dernier_evt", at).alias("nb_jours_dernier_evt"),
                       elapsed_days("date_ent_relation", at).alias("delai_extraction"))
    lineage = {c: "profile" for c in NUMERIC + ["flag_eligible_md", "anciennete_annees", "anciennete_emploi",
                                                 "nb_jours_dernier_evt", "delai_extraction", *PROFILE_CATEGORIES]}
    contracts = p.contracts()
    families = {"auto": "AUTO", "equip": "EQUIPEMENT", "perso": "PRET|PERSONNEL", "renouvelable": "RENOUVELABLE"}
    con = contracts.groupBy("tiers_client").agg(
        F.count_distinct("ie_affaire").alias("ct_nb_contrats"),
        F.count(F.lit(1)).alias("ct_nb_lignes"),
        F.max("mt_init_brut").alias("ct_max_mt_init_brut"),
        *[F.avg(c).alias(f"ct_moy_{c}") for c in C.CONTRACT_NUMBERS if "impaye" not in c],
        *[F.sum(c).alias(f"ct_total_{c}") for c in ("nb_impaye", "nb_impaye_regle", "solde_impaye")],
        F.max("nb_impaye").alias("ct_max_nb_impaye"),
        _flag(F.col("nb_impaye") > 0, "ct_flag_impaye"), _flag(F.col("mt_encours_ctx") > 0, "ct_flag_contentieux"),
        *[_flag(keyword_match("produit_wfs", rule), f"ct_flag_credit_{name}") for name, rule in families.items()],
        *[F.count_if(keyword_match("produit_wfs", rule)).alias(f"ct_nb_credits_{name}") for name, rule in families.items()],
        _flag(keyword_match("type_prel_actuel", "VIREMENT"), "ct_flag_prel_virement"),
        _flag(keyword_match("type_prel_actuel", "PRELEVEMENT"), "ct_flag_prel_prelevement"),
        _flag(F.upper("modif_affaire") == "O", "ct_flag_modif_affaire"),
        F.count_if(F.col("date_entree_ctx").isNotNull()).alias("ct_nb_ctx"),
        F.avg(elapsed_days("date_ech_init", "date_ech_reel")).alias("ct_moy_retard_echeance"),
        F.avg(elapsed_days("date_mep", "date_trt_extr")).alias("ct_moy_delai_extraction"))
    con = con.join(group_modes(contracts, ["tiers_client"], CONTRACT_MODES), "tiers_client", "left")
    lineage.update({c: "contract" for c in con.columns if c != "tiers_client"})
    cl = contact_lifetime(p.contacts()).select(
        "tiers_client", F.col("n_contacts").alias("ci_nb_contacts"), F.col("n_campaigns").alias("ci_nb_campagnes"),
        F.col("nb_sms_total").alias("ci_nb_sms"), F.col("nb_voice_total").alias("ci_nb_voice"),
        F.col("sms_failure_rate").alias("ci_taux_echec_sms"))
    lineage.update({c: "contact" for c in cl.columns if c != "tiers_client"})
    bridge = crm_bridge(p.raw("customer_profiles"))

    def via_bridge(tickets, measures, prefix, source):
        per = bridge.join(tickets, "id_tiers_siebel", "inner").groupBy("tiers_client").agg(*measures)
        per = per.select("tiers_client", *[F.col(c).alias(prefix + c) for c in per.columns if c != "tiers_client"])
        lineage.update({c: source for c in per.columns if c != "tiers_client"})
        return per
    handling = elapsed_days("date_creation", "date_fin")
    age = F.avg(elapsed_days("date_creation", "date_trt_extr"))

    def distinct(col, name):
        return F.count_distinct(F.trim(col)).alias(name)
    sv = via_bridge(p.service(), [
        F.count(F.lit(1)).alias("nb_lignes"), distinct("id_demande", "nb_demandes"),
        distinct("agence_creation", "nb_agences"), distinct("num_affaire", "nb_affaires"),
        F.avg(handling).alias("moy_duree_traitement"), age.alias("moy_delai_extraction"),
        F.count_if(F.col("date_fin").isNull()).alias("nb_ouvertes"),
        F.count_if(F.col("date_fin_theorique").isNull()).alias("nb_sans_delai"),
        *_ticket_flags(C.SERVICE_FLAGS + C.MORE_SERVICE_FLAGS)], "sv_", "service")
    rc = via_bridge(p.complaints(), [
        distinct("id_demande", "nb_reclamations"), distinct("agence_creation", "nb_agences"),
        distinct("num_affaire", "nb_affaires"),
        F.avg(handling).alias("moy_duree_traitement"), age.alias("moy_age"),
        F.count_if(F.col("date_fin").isNull()).alias("nb_ouvertes"),
        F.count_if(F.col("date_fin_theorique").isNull()).alias("nb_sans_delai"),
        *_ticket_flags(C.COMPLAINT_FLAGS + C.MORE_COMPLAINT_FLAGS)], "rc_", "complaint")
    di = via_bridge(p.inquiries(), [
        distinct("id_demande", "nb_demandes"), distinct("agence_creation", "nb_agences"),
        F.min("date_creation").alias("date_premiere_demande"), F.max("date_creation").alias("date_derniere_demande"),
        age.alias("moy_delai_extraction"),
        *_ticket_flags(C.INQUIRY_FLAGS + C.MORE_INQUIRY_FLAGS)], "di_", "inquiry")
    out = (prof.join(con, "tiers_client", "left").join(cl, "tiers_client", "left")
           .join(sv, "tiers_client", "left").join(rc, "tiers_client", "left").join(di, "tiers_client", "left"))
    return out, lineage


def screening_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer screening inputs of all six sources."""
    return build_candidates(Panel(spark, root))[0]


def _lineage_df(spark, lineage):
    return spark.createDataFrame(sorted(lineage.items()), "feature string, source string")


def _candidates(p: Panel) -> tuple[DataFrame, dict[str, str]]:
    """Candidates computed once per job (reliable checkpoint), since every
    test reads them; dates as day numbers."""
    cand, lineage = build_candidates(p)
    cand = cand.withColumns({c: F.unix_date(F.to_date(c)) for c in ("di_date_premiere_demande", "di_date_derniere_demande")})
    checkpoint_dir(p.spark)
    return cand.checkpoint(eager=True), lineage


def screen_candidates(spark: SparkSession, p: Panel, cand: DataFrame, lineage: dict) -> DataFrame:
    """t test when a feature looks normal (Shapiro-Wilk p > 0.05),
    Mann-Whitney otherwise, chi-square for categories; keep p < 0.05."""
    num_cols = numeric_candidates(lineage)
    long = T.to_long(cand, num_cols)
    keyed = cand.select("tiers_client", F.col("ever_label").alias("label"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in num_cols])))
    norm = T.normality(keyed, 500, 42).select("feature", "is_normal")
    tt = T.t_test(long).select("feature", F.col("t").alias("t_stat"), F.col("p_value").alias("t_p"))
    mw = T.mann_whitney(long).select("feature", F.col("z").alias("mw_z"), F.col("p_value").alias("mw_p"))
    normal = F.coalesce(F.col("is_normal"), F.lit(False))
    num = (tt.join(mw, "feature", "full").join(norm, "feature", "left")
           .select("feature", F.lit("numeric").alias("kind"),
                   F.when(normal, "t_test").otherwise("mann_whitney").alias("test"),
                   F.when(normal, F.col("t_stat")).otherwise(F.col("mw_z")).alias("statistic"),
                   F.when(normal, F.col("t_p")).otherwise(F.col("mw_p")).alias("p_value")))
    chi = T.chi_square(T.to_long(cand, CANDIDATE_CATEGORIES, cast=None)).select(
        "feature", F.lit("categorical").alias("kind"), F.lit("chi_square").alias("test"),
        F.col("chi2").alias("statistic"), "p_value")
    lin = _lineage_df(spark, lineage)
    # The lineage table has one row per candidate feature.
    allr = num.unionByName(chi).join(F.broadcast(lin), "feature", "left")
    return allr.select("source", "feature", "kind", "test", "statistic", "p_value",
                       F.when(F.col("p_value") < 0.05, 1).otherwise(0).alias("kept"))


def feature_screening(spark: SparkSession, root: str) -> DataFrame:
    """Test every candidate of the six sources against the ever label and
    keep those with p below 0.05."""
    p = Panel(spark, root)
    cand, lineage = _candidates(p)
    return screen_candidates(spark, p, cand, lineage)


def screening_summary(spark: SparkSession, root: str) -> DataFrame:
    """Kept and excluded counts per source, and numeric features ranked by
    absolute point-biserial correlation."""
    p = Panel(spark, root)
    cand, lineage = _candidates(p)
    verdicts = screen_candidates(spark, p, cand, lineage)
    r = T.point_biserial(T.to_long(cand, numeric_candidates(lineage)), fill="median").select("feature", "r")
    j = verdicts.join(r, "feature", "left")
    per_source = Window.partitionBy("source")
    # One row per candidate feature (a few dozen): a global rank is cheap.
    rank = Window.orderBy(F.abs(F.col("r")).desc_nulls_last(), F.col("feature"))
    neg_log = F.when(F.col("p_value").isNotNull(),
                     -F.log10(F.when(F.col("p_value") == 0, 1e-10).otherwise(F.col("p_value"))))
    return j.select("source", "feature", "test", "p_value", "kept", F.abs("r").alias("abs_r"),
                    F.row_number().over(rank).alias("rank_no"),
                    F.sum("kept").over(per_source).alias("n_kept_source"),
                    F.sum(1 - F.col("kept")).over(per_source).alias("n_excluded_source"),
                    neg_log.alias("neg_log10_p"))


ZERO_FILL_PREFIXES = ("ct_nb", "ct_total", "ct_flag", "ci_", "sv_nb", "sv_flag", "rc_nb", "rc_flag", "di_nb", "di_flag")


def screen_after_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Mann-Whitney and point-biserial tests after filling each candidate:
    counts, totals and flags with 0 (absence means none), other measures
    with their median."""
    cand, lineage = _candidates(Panel(spark, root))
    cols = numeric_candidates(lineage)
    long = T.to_long(cand, cols)
    zero = [c for c in cols if c.startswith(ZERO_FILL_PREFIXES)]
    med = exact_quantiles(long.filter(~F.col("feature").isin(zero)), "value", [0.5], groups=["feature"]) \
        .select("feature", F.col("q").alias("__m"))
    # One median per feature.
    filled = long.join(F.broadcast(med), "feature", "left").withColumn(
        "fill", F.when(F.col("feature").isin(zero), "zero").otherwise("median")).withColumn(
        "fill_value", F.when(F.col("fill") == "zero", 0.0).otherwise(F.coalesce("__m", F.lit(0.0)))).withColumn(
        "value", F.coalesce(F.col("value"), F.col("fill_value")))
    fills = filled.groupBy("feature").agg(F.first("fill").alias("fill"), F.first("fill_value").alias("fill_value"))
    mw = T.mann_whitney(filled.select("feature", "value", "label")).select(
        "feature", "n0", "n1", "u0", "z", F.col("p_value").alias("mw_p_value"))
    pb = T.point_biserial(filled.select("feature", "value", "label"), fill="zero").select(
        "feature", "r", F.col("p_value").alias("pb_p_value"))
    return fills.join(mw, "feature", "left").join(pb, "feature", "left")
