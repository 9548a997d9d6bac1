"""Find clients kept under several ids although their names or e-mail addresses differ slightly.

Two records can only be one person if their e-mail addresses are at most one keystroke apart and at
least one of their names is the same.  Such pairs are found by equality: every address is listed
without each of its characters in turn, next to each name.  Whether a pair is one person is then
decided by what else agrees.  An agreement counts for more, the rarer it is among unrelated clients;
how often true pairs agree, and how many pairs are true, is learned by expectation-maximisation
from the pairs themselves.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdesk.functions.expressions import fold
from salesdesk.operators.components import connected_components
from salesdesk.scratch import Scratch
from salesdesk.sources.tables import read_tables

NAMES = ["first_name", "last_name"]
DETAILS = ["email", *NAMES, "country"]
#: What is compared in a pair; its one name that is the same anyway is no evidence.
COMPARED = ["email", "both_names", "country"]
#: Longer addresses are not valid, and only compared whole.
LONGEST_ADDRESS = 254


def _near_addresses() -> Column:
    """Hashes of an address and of it without each character; one keystroke apart, two share one."""
    email = F.col("email")
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(email)),
        lambda k: F.xxhash64(F.concat(F.substr(email, F.lit(1), k - 1), F.substr(email, k + 1))),
    )
    short = F.length(email).between(1, LONGEST_ADDRESS)
    return F.explode(F.array_distinct(F.concat(F.array(F.xxhash64(email)), F.when(short, shorter).otherwise(F.array().cast("array<bigint>")))))


def candidate_pairs(people: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of ``people`` (``id`` and :data:`DETAILS`) that may be one person, and whether
    each of :data:`COMPARED` agrees: 1, 0, or null if a record lacks it.  Names may differ by a keystroke."""
    people = people.where("email IS NOT NULL")
    names = F.explode(F.array(*(F.struct(F.lit(c).alias("kind"), F.col(c).alias("name")) for c in NAMES)))
    # A record becomes some eighty rows, so few bytes are worth many tasks, and a row is two numbers only.
    spread = people.repartition(int(people.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id")
    named = spread.select("id", "email", names.alias("shared")).where("shared.name IS NOT NULL")
    listed = named.select("id", "shared", _near_addresses().alias("near")).select("id", F.xxhash64("shared", "near").alias("near"))
    # The planner takes the list for as small as the records; broadcast, it would overflow the driver.
    x, y = listed.alias("x"), listed.hint("merge").alias("y")
    pairs = x.join(y, "near").where("x.id < y.id").select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
    for end, name in (("a", "own"), ("b", "other")):
        pairs = pairs.join(people.select(F.col("id").alias(end), F.struct(*DETAILS).alias(name)), end)
    # Equal hashes only suggest a pair; what it has to share is compared here.
    one_name = F.coalesce(*(F.when(F.col(f"own.{c}") == F.col(f"other.{c}"), True) for c in NAMES))
    pairs = pairs.where(one_name & (F.levenshtein("own.email", "other.email", 1) >= 0)).distinct()
    same = {c: F.col(f"own.{c}") == F.col(f"other.{c}") for c in ("email", "country")}
    near = [F.levenshtein(f"own.{c}", f"other.{c}", 1) >= 0 for c in NAMES]
    same["both_names"] = F.when(near[0].isNotNull() & near[1].isNotNull(), near[0] & near[1])
    return pairs.select("a", "b", *(agrees.cast("int").alias(c) for c, agrees in same.items()))


def learn_weights(patterns: list[tuple[dict[str, int | None], int]], by_chance: dict[str, float], rounds: int = 50) -> tuple[float, dict[str, float]]:
    """The share of true pairs, and how often each detail agrees in them.

    ``patterns`` are combinations of agreements with their number of pairs, and ``by_chance`` how often
    each detail agrees between unrelated clients.
    """
    share, agree = 0.5, dict.fromkeys(by_chance, 0.9)
    total = sum(n for _, n in patterns)
    for _ in range(rounds):
        true = [n * match_probability(pattern, share, agree, by_chance) for pattern, n in patterns]
        # One made-up pair either way keeps every weight between 0 and 1.
        share = (sum(true) + 1) / (total + 2)
        for c in agree:
            known = [(t, pattern[c]) for t, (pattern, _) in zip(true, patterns) if pattern[c] is not None]
            agree[c] = (sum(t for t, same in known if same) + 1) / (sum(t for t, _ in known) + 2)
    return share, agree


def match_probability(pattern: dict[str, int | None], share: float, agree: dict[str, float], by_chance: dict[str, float]) -> float:
    odds = share / (1 - share)
    for c, same in pattern.items():
        if same is not None:
            odds *= agree[c] / by_chance[c] if same else (1 - agree[c]) / (1 - by_chance[c])
    return odds / (1 + odds)


def _chance_of_agreement(people: DataFrame, column: str) -> float:
    """How often two unrelated people have the same value."""
    values = people.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).cast("double").alias("n"))
    same, total = values.agg(F.sum(F.col("n") * F.col("n")), F.sum("n")).first()
    return min(max(same / total**2, 1e-6), 0.99) if total else 0.5


def record_links(clients: DataFrame, least: float = 0.9) -> DataFrame:
    """Per client id that seems to repeat another one: ``id``, ``person_id``, the smallest id of the same
    person, and ``probability``, that of the id's surest link.

    Case and surrounding white space never count as a difference.  Ids with the same details are linked to
    the smallest of them, not to each other.  Clients without an e-mail address or any name are not linked.
    """
    work = Scratch(clients.sparkSession, "record-links")
    people = clients.where("id IS NOT NULL").select("id", *(fold(c).alias(c) for c in DETAILS)).distinct()
    usable = people.where("email IS NOT NULL AND coalesce(first_name, last_name) IS NOT NULL")
    details = F.struct(*DETAILS).alias("details")
    alike = work.table(usable.groupBy(details).agg(F.min("id").alias("first")), "alike")
    repeats = usable.select("id", details).join(alike, "details").where("id <> first")
    pairs = work.table(candidate_pairs(alike.select(F.col("first").alias("id"), "details.*")), "pairs")

    first, last, country = (_chance_of_agreement(people, c) for c in (*NAMES, "country"))
    # Unrelated candidates share one name; and as likely as not, their near addresses are equal.
    by_chance = {"email": 0.5, "both_names": first * last / (first + last - first * last), "country": country}
    patterns = [({c: row[c] for c in COMPARED}, row["count"]) for row in pairs.groupBy(*COMPARED).count().collect()]
    share, agree = learn_weights(patterns, by_chance)
    odds = F.lit(math.log(share / (1 - share)))
    for c in COMPARED:
        weights = math.log(agree[c] / by_chance[c]), math.log((1 - agree[c]) / (1 - by_chance[c]))
        odds += F.when(F.col(c) == 1, weights[0]).when(F.col(c) == 0, weights[1]).otherwise(0.0)
    scored = pairs.select("a", "b", (1 / (1 + F.exp(-odds))).alias("probability")).where(F.col("probability") >= least)
    links = work.table(scored.union(repeats.select("first", "id", F.lit(1.0))), "links")
    surest = links.select(F.explode(F.array("a", "b")).alias("id"), "probability").groupBy("id").agg(F.max("probability").alias("probability"))
    people_of = connected_components(links, "a", "b").select(F.col("node").alias("id"), F.col("component").alias("person_id"))
    return people_of.join(surest, "id").select("id", "person_id", "probability")


def client_record_links(spark: SparkSession, folder: str) -> DataFrame:
    return record_links(*read_tables(spark, folder, "traders"))
