"""Business vocabulary of the lender's extracts, kept as data.

Operators are generic (they take column names and rule lists); the values
below are what the credit panel needs.  Keyword rules use ``A..B`` for "A
followed later by B" and ``|`` for alternatives, matched on upper-cased text
with accents kept.
"""

from __future__ import annotations

# Panel calendar: twelve labelled months and the month to score.
SCORE_PERIOD = "012026"
TRAIN_PERIODS = ["012025", "022025", "032025", "042025", "052025", "062025",
                 "072025", "082025", "092025", "102025"]
VALIDATION_PERIOD = "112025"
TEST_PERIOD = "122025"
LABELLED_PERIODS = TRAIN_PERIODS + [VALIDATION_PERIOD, TEST_PERIOD]
OUTCOME_PERIOD = "022026"

# Cleaned numeric columns.
PROFILE_NUMBERS = ["age_client", "revenu_mensuel", "nbr_enfant", "charges_clie", "mensualite_loyer"]
PROFILE_CATEGORIES = ["csp_mkt", "secteur_activite", "civilite_client", "prem_produit",
                      "canal_ent_relation", "type_client", "activite_profession", "dernier_evt",
                      "type_prel_prioritaire"]
PROFILE_TIMES = ["date_trt_extr", "date_ent_relation", "date_dernier_evt", "date_embauche"]

CONTRACT_NUMBERS = ["mt_init_brut", "mt_init_net", "mt_cap_rest", "mt_interets", "mt_encours_ctx",
                    "mt_apport_ttc", "mt_vr", "mt_dg", "montant_bien_ttc", "mt_rachat_part",
                    "mt_rachat_tot", "nb_impaye", "nb_impaye_regle", "solde_impaye", "taux_credit",
                    "mensualite", "mensualite_av_der", "duree_initiale", "duree_actuelle",
                    "nbr_ech_rest", "differe"]
CONTRACT_CATEGORIES = ["produit_wfs", "canal_prov", "type_prel_actuel", "type_prel_init", "type_bien",
                       "marque_bien", "modele_bien", "code_reseau", "modif_affaire"]
CONTRACT_TIMES = ["date_trt_extr", "date_mep", "date_entree_ctx", "date_ech_init", "date_ech_reel",
                  "date_modif_affaire"]

CONTACT_COUNTERS = ["nb_sms_recu_j", "nb_sms_failed_j", "nb_sms_retry_j", "nb_appels_recu_tmk_j",
                    "nb_appels_failed_tmk_j", "nb_appels_recu_msgvocale_j",
                    "nb_appels_failed_msgvocale_j"]

# Product families of contracts (they may overlap).
PRODUCT_FAMILIES = {
    "auto": "AUTO",
    "equip": "EQUIPEMENT",
    "perso": "PRET|PERSONNEL",
    "renouvelable": "RENOUVELABLE",
}

# How contract numbers are summed up per customer and month.  The first means leave NULL
# out; the others, and the totals, count it as 0.
CONTRACT_MEANS = ["mt_init_brut", "mt_cap_rest", "montant_bien_ttc", "taux_credit", "duree_initiale", "duree_actuelle",
                  "nbr_ech_rest"]
CONTRACT_MEANS_WITH_ZERO = ["mt_apport_ttc", "mt_rachat_tot", "mt_vr", "mt_dg", "mensualite", "mensualite_av_der", "differe"]
CONTRACT_TOTALS = ["nb_impaye", "nb_impaye_regle", "solde_impaye"]

# Service-request status groups (exact upper-cased values).
STATUS_ACTIVE = ["OUVERTE", "EN COURS", "EN ATTENTE", "INITIEE", "EN_COURS_TRAITEMENT",
                 "EN_ATTENTE_COMPLEMENT"]
STATUS_CLOSED = ["CLOTUREE", "TRAITEE", "TRAITE_AVEC_FORCAGE"]
STATUS_CANCELLED = ["ANNULEE", "REJETEE", "EN_ECHEC", "DOUBLON"]

# Keyword flags of the warehouse ticket features: (output column, source column, rule).
SERVICE_FLAGS = [
    ("flag_recouvrement", "categorie", "RECOUVREMENT"),
    ("flag_main_levee", "categorie", "MAIN..LEVEE"),
    ("flag_modification", "categorie", "MODIFICATION"),
    ("flag_fidelisation", "categorie", "FIDELISATION"),
    ("flag_opposition", "sous_categorie", "OPPOSITION"),
    ("flag_cloture", "sous_categorie", "CLOTURE"),
    ("flag_changement_banque", "sous_categorie", "CHANGEMENT..BANQUE"),
    ("flag_situation_credit", "sous_categorie", "SITUATION..CREDIT"),
    ("flag_main_levee_auto", "sous_categorie", "MAIN..LEVEE"),
    ("flag_attestation_fin", "sous_categorie", "ATTESTATION"),
    ("flag_report_echeance", "sous_categorie", "REPORT..ECHEANCE"),
]
# A list holds whole values, not keywords.
SERVICE_STATE_FLAGS = [("flag_sav_actif", "statut_demande", STATUS_ACTIVE), ("flag_sav_cloture", "statut_demande", STATUS_CLOSED),
                       ("flag_sav_annule", "statut_demande", STATUS_CANCELLED), ("flag_canal_tel", "canal", "TEL")]
COMPLAINT_FLAGS = [("flag_double_prelevement", "sous_categorie", "DOUBLE..PRELEV")]
INQUIRY_FLAGS = [
    ("flag_demande_pret", "categorie", "PRET"),
    ("flag_sav", "categorie", "SAV"),
    ("flag_simulation", "sous_categorie", "SIMULATION"),
    ("flag_sort_dossier", "sous_categorie", "SORT..DOSSIER"),
    ("flag_report_echeance", "sous_categorie", "REPORT..ECHEANCE"),
    ("flag_rachat_credit", "sous_categorie", "RACHAT"),
]

# Further ticket flags that are screened; a list holds whole values, not keywords.
MORE_SERVICE_FLAGS = [
    ("flag_attestation", "categorie", "ATTESTATION"),
    ("flag_reglement_anticipe", "categorie", "REGLEMENT..ANTICIPE"),
    ("flag_sinistre", "categorie", "SINISTRE"),
    ("flag_jugement", "categorie", "JUGEMENT"),
    ("flag_autorisation_voyage", "sous_categorie", "AUTORISATION..QUITTER"),
    ("flag_sav_actif", "statut_demande", ["OUVERTE", "EN COURS", "EN ATTENTE", "INITIEE", "EN_COURS_TRAITEMENT",
                                          "EN_ATTENTE_COMPLEMENT"]),
    ("flag_sav_cloture", "statut_demande", ["CLOTUREE", "TRAITEE", "TRAITE_AVEC_FORCAGE"]),
    ("flag_sav_annule", "statut_demande", ["ANNULEE", "REJETEE", "EN_ECHEC", "DOUBLON"]),
    ("flag_sav_force", "statut_demande", ["TRAITE_AVEC_FORCAGE"]),
    ("flag_canal_web", "canal", ["WEB"]),
    ("flag_canal_agence", "canal", ["AGENCE"]),
    ("flag_canal_tel", "canal", "TEL"),
]
MORE_COMPLAINT_FLAGS = [
    ("flag_fichage", "categorie", "FICHAGE"),
    ("flag_covid", "categorie", "COVID"),
    ("flag_prelevement", "categorie", "PRELEVEMENT"),
    ("flag_facturation", "categorie", "FACTURATION"),
    ("flag_qualite", "categorie", "QUALITE"),
    ("flag_recla_reglementaire", "categorie", "RECLAMATION"),
    ("flag_fichage_experian", "sous_categorie", "FICHAGE..EXPERIAN"),
    ("flag_fichage_impaye", "sous_categorie", "FICHAGE..IMPAYE"),
    ("flag_fraude", "sous_categorie", "FRAUD"),
    ("flag_passage_ctx", "sous_categorie", "PASSAGE..CTX"),
    ("flag_report", "sous_categorie", "REPORT|REPPORT"),
    ("flag_prelevement_tort", "sous_categorie", "PRELEV..TORT"),
    ("flag_retard", "sous_categorie", "RETARD|DELAI"),
    ("flag_reglement_anticipe", "sous_categorie", "REGLEMENT..ANTICIPE"),
    ("flag_recla_active", "statut_demande", ["OUVERTE", "EN COURS", "EN ATTENTE"]),
    ("flag_recla_cloture", "statut_demande", ["CLOTUREE"]),
    ("flag_recla_annule", "statut_demande", ["ANNULEE"]),
    ("flag_canal_web", "canal", ["WEB"]),
    ("flag_canal_agence", "canal", ["AGENCE"]),
    ("flag_canal_tel", "canal", "TEL"),
]
MORE_INQUIRY_FLAGS = [
    ("flag_produit_campagne", "categorie", "PRODUIT|CAMPAGNE"),
    ("flag_info_diverse", "categorie", "INFORMATION"),
    ("flag_situation_credit", "sous_categorie", "SITUATION..CREDIT"),
    ("flag_intention", "sous_categorie", "CONDITIONS|DOCUMENTS"),
    ("flag_info_impaye", "sous_categorie", "IMPAYE"),
    ("flag_main_levee", "sous_categorie", "MAIN..LEVEE"),
    ("flag_recouvrement", "sous_categorie", "RECOUVREMENT"),
    ("flag_canal_tel", "canal", "TELEPHONE"),
    ("flag_canal_agence", "canal", "CLIENT..PLACE"),
    ("flag_canal_digital", "canal", "INTERNET|EMAIL|CHATBOT"),
    ("flag_canal_facebook", "canal", "FACEBOOK"),
]

# Lake form of the ticket flags: word pairs in either order, RACHAT added for
# service, and no MAIN..LEVEE, CHANGEMENT..BANQUE or SORT..DOSSIER.
LAKE_SERVICE_FLAGS = [
    ("flag_recouvrement", "categorie", "RECOUVREMENT"),
    ("flag_modification", "categorie", "MODIFICATION"),
    ("flag_fidelisation", "categorie", "FIDELISATION"),
    ("flag_opposition", "sous_categorie", "OPPOSITION"),
    ("flag_cloture", "sous_categorie", "CLOTURE"),
    ("flag_situation_credit", "sous_categorie", "SITUATION..CREDIT"),
    ("flag_attestation_fin", "sous_categorie", "ATTESTATION"),
    ("flag_report_echeance", "sous_categorie", "REPORT..ECHEANCE"),
    ("flag_rachat", "sous_categorie", "RACHAT"),
]
LAKE_COMPLAINT_FLAGS = [("flag_double_prelevement", "sous_categorie", "DOUBLE..PRELEV")]
LAKE_INQUIRY_FLAGS = [
    ("flag_demande_pret", "categorie", "PRET"),
    ("flag_sav", "categorie", "SAV"),
    ("flag_simulation", "sous_categorie", "SIMULATION"),
    ("flag_report_echeance", "sous_categorie", "REPORT..ECHEANCE"),
    ("flag_rachat_credit", "sous_categorie", "RACHAT"),
]

# Recoding of profile and contract categories into segment groups.
TITLE_GROUPS = {"HOMME": ["Monsieur"], "FEMME": ["Madame", "Mademoiselle"]}
FIRST_PRODUCT_GROUPS = {
    "CREDIT_MENAGES": ["Credit des menages"],
    "CREDIT_AUTO": ["Credit Auto"],
    "LOA": ["Toutes affaires LOA", "Affaire LOA"],
    "REVOLVING": ["Credit Revolving"],
}
LAST_EVENT_GROUPS = {"DEMANDE_CREDIT": ["Demande de credit"], "RECLAMATION": ["Demande de reclamation"]}
# Acquisition channels counted as active marketing.
ACTIVE_CHANNELS = ["MAILING", "TELEMARKET", "AFFICHAGE", "DEPLIANT", "BOUCHE A O", "ENTREPRISE", "SALON"]
# Dealer network codes by brand segment.
NETWORK_GROUPS = {
    "PREMIUM": ["BMW", "AUDI", "MERC", "ALFA", "JAGU", "LAND", "VOLV", "ROVE", "CADI"],
    "POPULAIRE": ["RENA", "PEUG", "CITR", "FIAT", "HYUN", "TOYO", "DACI", "OPEL", "SEAT", "SKOD",
                  "FORD", "VOLK"],
    "ASIATIQUE": ["KIA", "MITS", "NISS", "HOND", "SUZU", "MAZD", "DAEW", "DAIH", "SSAN"],
    "RESEAU_BANQUE": ["MARJ", "AUT2", "DIGI", "AEDM", "E130", "E250", "E300", "E400", "E450", "E500",
                      "E600", "E700", "E730", "E800", "E820", "E960"],
}

# Indicator vocabularies of the lake mart, matched on upper-cased text:
# six job classes and five first-product codes.
JOB_CLASSES = ["SALARIE", "RETRAITE", "PROFESSION_LIBERALE", "COMMERCANT", "FONCTIONNAIRE",
               "SANS_EMPLOI"]
FIRST_PRODUCTS = ["CREDIT_AUTO", "CREDIT_IMMO", "CREDIT_PERSO", "CREDIT_EQUIP", "AUTRE"]

UNKNOWN = "INCONNU"
