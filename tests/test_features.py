"""Contract, ticket and mart measures on hand-computed rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from scorelake import config as C
from scorelake.operators import features as G
from scorelake.operators.contacts import contact_lifetime
from scorelake.plans.features import build_feature_mart, build_lake_mart
from scorelake.plans.inputs import Panel

NUMBERS = {c: "double" for c in C.CONTRACT_NUMBERS}
CONTRACT = ({"tiers_client": "string", "periode_trt": "string", "ie_affaire": "string"} | NUMBERS
            | {c: "string" for c in C.CONTRACT_CATEGORIES} | {c: "timestamp_ntz" for c in C.CONTRACT_TIMES})
TICKET = {c: "string" for c in ("id_tiers_siebel", "periode_trt", "id_demande", "num_affaire", "agence_creation", "categorie",
                                "sous_categorie", "statut_demande", "canal")} | {
    c: "timestamp_ntz" for c in ("date_trt_extr", "date_creation", "date_fin", "date_fin_theorique")}


def table(spark, schema, rows, **same):
    return spark.createDataFrame([tuple((same | row).get(c) for c in schema) for row in rows], ", ".join(f"{c} {t}" for c, t in schema.items()))


def day(month, n):
    return dt.datetime(2025, month, n)


def test_contract_measures(spark):
    rows = [dict(ie_affaire="A", mt_init_brut=100.0, mensualite=30.0, nb_impaye=2.0, produit_wfs="Credit auto", canal_prov="B",
                 date_mep=day(1, 1), date_trt_extr=day(2, 1), montant_bien_ttc=7.0),
            dict(ie_affaire="A", mt_init_brut=None, mensualite=None, nb_impaye=None, type_prel_actuel="prelevement", canal_prov="A",
                 date_entree_ctx=day(1, 5)),
            dict(ie_affaire="B", mt_init_brut=300.0, mensualite=0.0, nb_impaye=1.0, mt_encours_ctx=0.0, canal_prov="", type_bien="x",
                 date_ech_init=day(3, 10), date_ech_reel=day(3, 4))]
    got = G.contract_features(table(spark, CONTRACT, rows, tiers_client="1", periode_trt="022025")).first().asDict()
    want = {"nb_credits": 2, "nb_credits_ctx": 1, "moy_mt_init_brut": 200.0, "moy_mensualite": 10.0, "moy_mt_apport": 0.0, "moy_differe": 0.0,
            "moy_taux_credit": None, "moy_montant_bien": 7.0, "total_nb_impaye": 3.0, "max_nb_impaye": 2.0, "total_solde_impaye": 0.0,
            "flag_impaye": 1, "flag_contentieux": 0, "flag_prel_prelevement": 1, "moy_retard_echeance": -6.0, "moy_delai_extraction": 31.0,
            "canal_prov_principal": "A", "code_reseau_principal": None, "type_bien_principal": "x", "nb_credits_auto": 1, "sum_mt_auto": 100.0}
    assert {c: got[c] for c in want} == want


SERVICE = [dict(agence_creation="a", num_affaire="1", categorie="RECOUVREMENT amiable", sous_categorie="ECHEANCE REPORTEE", statut_demande="ouverte",
                date_creation=day(1, 1), date_fin=day(1, 9), canal="TEL ENTRANT"),
           dict(agence_creation="a", num_affaire=None, sous_categorie="RACHAT", statut_demande="DOUBLON", date_creation=day(1, 21),
                date_fin_theorique=day(3, 1)),
           dict(agence_creation="b", num_affaire="2", date_creation=None)]


def test_service_measures(spark):
    rows = table(spark, TICKET, SERVICE, id_tiers_siebel="k", periode_trt="012025", date_trt_extr=day(1, 31))
    got = G.service_features(rows).first().asDict()
    want = {"nb_sav": 3, "nb_agences": 2, "nb_affaires": 2, "flag_recouvrement": 1, "flag_report_echeance": 0, "flag_sav_actif": 1,
            "flag_sav_cloture": 0, "flag_sav_annule": 1, "flag_canal_tel": 1, "date_premier_sav": day(1, 1), "date_dernier_sav": day(1, 21),
            "moy_duree_traitement": 30.0, "nb_sav_non_clotures": 2, "nb_sav_sans_delai": 2, "moy_delai_extraction": 20.0}
    assert {c: got[c] for c in want} == want


def test_lake_ticket_features(spark):
    same = dict(id_tiers_siebel="k", periode_trt="012025", date_trt_extr=day(1, 31))
    other = table(spark, TICKET, [dict(id_demande="D1", categorie="demande de PRET", sous_categorie="ECHEANCE REPORT", date_creation=day(1, 3)),
                                  dict(id_demande="D1", categorie="SAV", date_creation=day(1, 5), date_fin=day(1, 6))], **same)
    rows = G.ticket_features_by_period(table(spark, TICKET, SERVICE, **same), other, other.withColumn("id_tiers_siebel", F.lit("only inquiries")))
    got = {r.id_tiers_siebel: r.asDict() for r in rows.collect()}
    want = {"nb_sav": 3, "nb_agences": 2, "nb_affaires": 2, "flag_rachat": 1, "flag_report_echeance": 1, "flag_sav_actif": 1, "flag_canal_tel": 1,
            "date_premier_sav": day(1, 1), "moy_duree_traitement": 30.0, "nb_sav_sans_delai": 2, "nb_reclamations": 1,
            "date_premiere_recla": day(1, 3), "date_derniere_recla": day(1, 5), "nb_recla_non_clotures": 1, "nb_demandes": None}
    assert {c: got["k"][c] for c in want} == want
    want = {"nb_sav": None, "nb_demandes": 1, "flag_demande_pret": 1, "dem_flag_sav": 1, "dem_flag_report_echeance": 1,
            "date_derniere_demande": day(1, 5)}
    assert {c: got["only inquiries"][c] for c in want} == want


def test_contact_days(spark):
    names = {"tiers_client": "string", "contact_ts": "timestamp_ntz", "flag_canal": "string", "rtc": "string"} | {c: "double" for c in C.CONTACT_COUNTERS}
    rows = table(spark, names, [dict(contact_ts=day(1, 1) + dt.timedelta(hours=23)), dict(contact_ts=day(1, 3)), dict(contact_ts=day(1, 3)), {}],
                 tiers_client="1")
    got = contact_lifetime(rows, with_days=True).first()
    assert (got.n_contacts, got.n_contact_days, got.contact_span_days) == (4, 2, 2)


@pytest.mark.parametrize("build", [build_feature_mart, build_lake_mart])
def test_marts_keep_the_spine(spark, data_dir, build):
    p = Panel(spark, os.path.join(data_dir, "sf0.001"))
    keys = lambda df: sorted(map(tuple, df.select("tiers_client", "periode_trt", "flag_transfo").collect()))
    mart = build(p)
    assert len(mart.columns) == len(set(mart.columns))
    assert keys(mart) == keys(p.spine().withColumnRenamed("label", "flag_transfo"))
