"""Linked client records and the history of client details, on small rows made up here."""

from __future__ import annotations

from itertools import combinations

from salesdesk import schemas
from salesdesk.plans import history as H
from salesdesk.plans import links as L
from tests.oracle import rows_of


def _keystrokes(a: str, b: str) -> int:
    before = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        now = [i]
        for j, y in enumerate(b, 1):
            now.append(min(now[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
        before = now
    return before[-1]


def _clients():
    # Invented people: thirty alone, and copies with a mistyped, cut or extended address or name.
    alone = [(i, f"Name{i % 6}", f"Family{i % 5}", f"{i:03d}{i:03d}@mail{i % 3}.test", "France") for i in range(30)]
    copies = [
        (100, "Name1", "Family1", alone[1][3].replace("@", "1@"), "France"),
        (101, "name2 ", "Family2", alone[2][3].upper(), "France"),
        (102, "Name3", "Famly3", alone[3][3][1:], "France"),
        (103, "Name4", "Family4", alone[4][3], None),
        (104, "Someone", "Else", alone[5][3], "Germany"),
        (105, None, "Family1", None, "France"), (106, None, None, alone[6][3], "France"), (107, "Name1", "Family1", "", "France"),
        (108, "Name1", "Family1", "x" * 3000, "France"), (2, "Name2", "Family2", "other@mail.test", "France"),
    ]
    return alone + copies


def test_candidates_equal_all_pairs_compared(spark):
    people = [(i, *(v.strip().lower() if v is not None else None for v in (e, f, l, c))) for i, f, l, e, c in _clients()]
    df = spark.createDataFrame(people, "id long, email string, first_name string, last_name string, country string")
    want = {
        (min(a[0], b[0]), max(a[0], b[0])) for a, b in combinations(people, 2)
        if a[0] != b[0] and a[1] is not None and b[1] is not None
        and any(x is not None and x == y for x, y in zip(a[2:4], b[2:4])) and abs(len(a[1]) - len(b[1])) < 2 and _keystrokes(a[1], b[1]) < 2
    }
    assert {(r.a, r.b) for r in L.candidate_pairs(df).collect()} == want and len(want) >= 4


def test_listed_addresses_are_never_gathered_on_the_driver(spark):
    people = spark.createDataFrame([(1, "a@mail.test", "x", "y", "France")], "id long, email string, first_name string, last_name string, country string")
    plan = L.candidate_pairs(people)._jdf.queryExecution().sparkPlan().toString()
    generated = [line for line in plan.splitlines() if "near" in line and "Join" in line]
    assert generated and all("SortMergeJoin" in line for line in generated)


def test_mistyped_copies_are_linked_and_others_are_not(spark):
    clients = spark.createDataFrame(_clients(), schemas.TRADERS)
    found = {r.id: r for r in L.record_links(clients).collect()}
    assert {i: r.person_id for i, r in found.items()} == {100: 1, 101: 2, 102: 3, 103: 4}
    assert all(0.9 <= r.probability <= 1 for r in found.values())
    assert L.record_links(clients.where("id < 0")).count() == 0


def test_one_address_of_very_many_people_forms_no_pairs_of_strangers(spark):
    shared = spark.range(3000).selectExpr("id", "concat('f', id) first_name", "concat('l', id) last_name", "'info@mail.test' email", "'France' country")
    assert L.candidate_pairs(shared).count() == 0
    copies = shared.selectExpr("id", "'a' first_name", "'b' last_name", "email", "country")
    assert {r.person_id for r in L.record_links(copies).collect()} == {0}


def _delivery(spark, clients, cards):
    return (
        spark.createDataFrame([(i, "F", "L", e, c) for i, e, c in clients], schemas.TRADERS),
        spark.createDataFrame([(i, "btc", kind, "0") for i, kind in cards], schemas.FINANCIALS),
    )


def test_history_follows_versions_over_deliveries(spark, workdir):
    table = f"{workdir}/history"
    one = _delivery(spark, [(1, "a", "FR"), (1, "a", "FR"), (2, None, "FR")], [(1, "visa"), (1, "jcb")])
    two = _delivery(spark, [(1, "a", "FR"), (3, "c", "NL")], [(1, "visa"), (9, "visa")])
    three = _delivery(spark, [(1, "a", "FR"), (2, None, "FR")], [(1, "visa"), (1, "jcb")])
    for number, delivery in enumerate((one, two, three), 1):
        assert H.store_delivery(spark, table, *delivery, number)
        # A second merge of the newest delivery leaves the stored table as it is.
        assert not H.store_delivery(spark, table, *delivery, number)
    got = {(r.client_identifier, r.credit_card_type, r.valid_from, r.valid_to) for r in H.read_history(spark, table).collect()}
    assert got == {(1, "visa", 1, None), (1, "jcb", 1, 1), (1, "jcb", 3, None), (2, None, 1, 1), (2, None, 3, None), (3, None, 2, 2)}


def test_a_corrected_delivery_replaces_what_it_said_before(spark):
    def details(*emails):
        return spark.createDataFrame([(1, e, "FR", None, None) for e in emails], ", ".join(f"{c} {'long' if c == 'client_identifier' else 'string'}" for c in H.DETAILS))

    first = H.merge(None, details("a", "b"), 1)
    wrong = H.merge(first, details("a", "c"), 2)
    right = H.merge(wrong, details("b", "d"), 2)
    assert {(r[1], r[5], r[6]) for r in rows_of(right)} == {("a", 1, 1), ("b", 1, None), ("d", 2, None)}
