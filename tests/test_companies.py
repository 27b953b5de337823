"""Company histories and contact groups on small rows made up for the tests."""

from __future__ import annotations

from firmgeo.config import cut_lineage
from firmgeo.operators import graph
from firmgeo.operators.companies import company_history, contact_groups


def test_history_splits_on_change_and_absence(spark):
    cols = ("release string, file_name string, record_no long, n_fields int, cnpj_basico string, cnpj_ordem string, "
            "cnpj_dv string, situacao_cadastral string, cnae_principal string, municipio string, cep string")
    r = lambda release, root, status, record=1, cep="1-2", n=30: (release, "f", record, n, root, "1", "2", status, " 47 ", "7", cep)
    rows = [r("a", "1", "2"), r("b", "1", "02"), r("c", "1", "8"), r("d", "1", "8"),  # changes in c
            r("a", "2", "2"), r("c", "2", "2"),  # missing in b and d
            r("b", "3", "2", 2), r("b", "3", None, 1), r("c", "3", "2", n=29)]  # the first record counts; short ones don't
    found = company_history(spark.createDataFrame(rows, cols), ["a", "b", "c", "d"])
    key = lambda root: f"{root:0>8}000102"
    state = ("47", "7", "12")
    assert {tuple(x) for x in found.collect()} == {
        (key("1"), "a", "c", "02", *state), (key("1"), "c", None, "08", *state),
        (key("2"), "a", "b", "02", *state), (key("2"), "c", "d", "02", *state),
        (key("3"), "b", "c", "00", *state)}


def test_contacts_group_through_chains(spark):
    rows = [(1, "11111111000101", None, ""), (2, "11111111000202", " A@x.example", None), (3, "22222222000101", "a@X.example ", "(4) 5"),
            (4, None, "", "45"), (5, "1234567", None, None), (6, "1234567", "", "")]
    found = contact_groups(spark.createDataFrame(rows, "id long, cnpj string, email string, telefone string"))
    assert {tuple(x) for x in found.collect()} == {(i, 1, 4, 2) for i in (1, 2, 3, 4)} | {(5, 5, 1, 0), (6, 6, 1, 0)}


def test_a_star_of_links_takes_one_turn(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(graph, "cut_lineage", lambda df: stored.append(cut_lineage(df)) or stored[-1])
    star = spark.range(1, 300).selectExpr("id a", "0L b")
    assert {r["component"] for r in graph.connected_components(star).collect()} == {0}
    assert len(stored) == 4  # the links, and three tables of the only turn
