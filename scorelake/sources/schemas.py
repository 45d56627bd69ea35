"""Declared schemas of the raw extracts.

The source database hands every column over as nullable text, so each raw
table is read with an explicit all-string schema: no type inference, and a
period such as ``012025`` can never come back as the number 12025.
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

RAW_COLUMNS: dict[str, list[str]] = {
    "subscription_flags": ["tiers_client", "periode_trt", "date_trt_extr", "flag_transfo"],
    "customer_profiles": [
        "tiers_client", "id_tiers_siebel", "periode_trt", "date_trt_extr",
        "age_client", "revenu_mensuel", "nbr_enfant", "charges_clie", "mensualite_loyer",
        "flag_eligible_md", "csp_mkt", "secteur_activite", "civilite_client", "prem_produit",
        "canal_ent_relation", "type_client", "activite_profession", "dernier_evt",
        "type_prel_prioritaire", "date_ent_relation", "date_dernier_evt", "date_embauche",
    ],
    "credit_contracts": [
        "tiers_client", "ie_affaire", "periode_trt", "date_trt_extr",
        "mt_init_brut", "mt_init_net", "mt_cap_rest", "mt_interets", "mt_encours_ctx",
        "mt_apport_ttc", "mt_vr", "mt_dg", "montant_bien_ttc", "mt_rachat_part", "mt_rachat_tot",
        "nb_impaye", "nb_impaye_regle", "solde_impaye", "taux_credit", "mensualite",
        "mensualite_av_der", "duree_initiale", "duree_actuelle", "nbr_ech_rest", "differe",
        "produit_wfs", "canal_prov", "type_prel_actuel", "type_prel_init", "type_bien",
        "marque_bien", "modele_bien", "code_reseau", "modif_affaire",
        "date_mep", "date_entree_ctx", "date_ech_init", "date_ech_reel", "date_modif_affaire",
    ],
    "marketing_contacts": [
        "id_tier", "periode_j", "flag", "rtc", "insert_date",
        "nb_sms_recu_j", "nb_sms_failed_j", "nb_sms_retry_j", "nb_appels_recu_tmk_j",
        "nb_appels_failed_tmk_j", "nb_appels_recu_msgvocale_j", "nb_appels_failed_msgvocale_j",
    ],
    "service_requests": [
        "id_lancement", "id_tiers_siebel", "periode_trt", "date_trt_extr", "id_demande",
        "num_affaire", "tiers_societe", "agence_creation", "src", "categorie", "sous_categorie",
        "statut_demande", "canal", "flag_copie", "date_creation", "date_fin", "date_fin_theorique",
    ],
    "complaint_tickets": [
        "id_lancement", "id_tiers_siebel", "periode_trt", "date_trt_extr", "id_demande",
        "num_affaire", "tiers_societe", "agence_creation", "categorie", "sous_categorie",
        "statut_demande", "canal", "flag_copie", "date_creation", "date_fin", "date_fin_theorique",
    ],
    "info_requests": [
        "id_lancement", "id_tiers_siebel", "periode_trt", "date_trt_extr", "id_demande",
        "agence_creation", "categorie", "sous_categorie", "canal", "flag_copie", "date_creation",
    ],
    "subscriber_outcomes": ["tiers_client", "periode_souscription"],
}

# The seven tables of the monthly panel (outcomes are a back-test list).
PANEL_TABLES = [
    "subscription_flags", "customer_profiles", "credit_contracts", "marketing_contacts",
    "service_requests", "complaint_tickets", "info_requests",
]
RAW_TABLES = PANEL_TABLES + ["subscriber_outcomes"]

# Key column whose distinct values the census counts, per panel table.
CENSUS_KEYS = {
    "subscription_flags": "tiers_client",
    "customer_profiles": "tiers_client",
    "credit_contracts": "tiers_client",
    "marketing_contacts": "id_tier",
    "service_requests": "id_demande",
    "complaint_tickets": "id_demande",
    "info_requests": "id_demande",
}


def raw_schema(table: str) -> StructType:
    """All-text, all-nullable schema of a raw table."""
    return StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS[table]])
