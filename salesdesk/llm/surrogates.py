"""Replace personal data and secrets in texts by invented values of the same kind and form.

A replacement is drawn from a keyed hash of the value alone, so a value gets the same replacement
wherever it occurs, and looks like what it replaces: an address stays an address, digits stay
digits, a card number keeps a valid check digit, a given name keeps its gender and script.  Each
word of a name is a value of its own, so a person named in full and by family name stays one person.
A name is known by the title before it, and then replaced wherever the same text mentions it.
The distinct values of the whole corpus are then checked together: a replacement that two values
share, or that is itself a value found in the corpus, is drawn again, and longer each time where
short ones could run out.

Everything is built-in DataFrame functions.  Only texts that hold such a value are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesdesk.scratch import Scratch

TITLES = (
    r"\b(?:Mr|Mrs|Ms|Miss|Mx|Dr|Prof|Professor|Herrn?|Frau|Monsieur|Madame|Mademoiselle|Mme|Mlle"
    r"|Señora?|Señorita|Sra?|Srta|Dra|Profesora?|Господин|Госпожа|Доктор|Профессор)\.? "
)
#: A word of a name; a possessive ending is no part of it.
NAME_WORD = r"\p{Lu}(?:\p{L}|['-]\p{L}\p{L})+"
SECRET = r"(?<![A-Za-z])(?i:password|passwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: Values that begin with a digit: social security and card numbers, and network addresses.
NUMBER = rf"(?:\d{{3}}-\d{{2,3}}-\d{{4}}\b|\d{{4}}(?:[ -]?\d{{4}}){{3}}\b|{OCTET}(?:\.{OCTET}){{3}}\b(?!\.\d))"
PHONE = r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4})"

#: What to find.  A match is a kept beginning (:data:`KEPT`) and the value to replace.
PATTERNS = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    # A masked secret, such as a row of asterisks, is none.
    SECRET + r"(?=[^\s\"']*[\p{L}0-9])[^\s\"']{6,}",
    r"\bAKIA[0-9A-Z]{16}\b",
    r"\b(?:ghp_|sk-)[A-Za-z0-9]{20,}",
    # A phone number ends before another value, whose digits would otherwise seem to continue it.
    rf"{PHONE}{{2,4}}?(?= {NUMBER})",
    rf"{PHONE}{{2,4}}\b",
    r"\(\d{3}\) ?\d{3}-\d{4}\b",
    rf"\b{NUMBER}",
    r"\b[A-Z]{2}\d{2}(?: ?\d{4}){3,6}(?: ?\d{1,3})?\b",
    rf"{TITLES}{NAME_WORD}(?: {NAME_WORD})?",
)
FOUND = "|".join(PATTERNS)
#: A sign that every match has; it is far quicker to look for.
HINT = rf"[0-9@=:]|AKIA|ghp_|sk-|{TITLES}"
KEPT = rf"^(?:{TITLES}|{SECRET}|AKIA|ghp_|sk-|\+\d{{1,3}}[ .-]?)"

NAME = rf"^{NAME_WORD}( {NAME_WORD})?$"
#: What may be another mention of a name, with or without a title.
MENTION = rf"(?<![\p{{L}}\p{{N}}_'@-]){NAME_WORD}"

#: Common given names by gender, lower case; other names are treated as family names.
FEMALE = (
    "anna anne barbara carmen claire elena elizabeth emma eva julia katharina laura linda lucia maria marie martha"
    " mary monika olga patricia sarah sophie susan ursula анна елена мария наталья ольга татьяна"
).split()
MALE = (
    "alexander antonio carlos charles daniel david francisco hans jack james jean john jose joseph karl louis luis"
    " michael paul peter pierre robert stefan thomas william александр алексей андрей дмитрий иван сергей"
).split()

#: Syllables of invented names, and how names end, by script.
SYLLABLES = {
    "latin": "bar bel cor dan del fen gal hol jor kel lan lor mar mel nor pel ral ros sal sel tal tor val ven wil yor".split(),
    "cyrillic": "бар бел вор дан дел гал лан лор мар мел нор пел рал рос сал сел тал тор вал вен".split(),
}
ENDINGS = {
    "latin": {"female": "ina", "male": "o", "family": "sen"},
    "cyrillic": {"female": "ина", "male": "ий", "family": "енко"},
}


def _kind(value: Column) -> Column:
    return (
        F.when(value.contains("@"), "email")
        .when(value.rlike(rf"^{OCTET}(\.{OCTET}){{3}}$"), "address")
        .when(value.rlike(r"^\d{4}([ -]?\d{4}){3}$"), "card")
        .when(value.rlike(NAME), "name")
        .otherwise("other")
    )


def _number(digest: Column, at: Column | int) -> Column:
    """The hash byte at position ``at`` (64 of them, then again from the first)."""
    place = F.lit(at) if isinstance(at, int) else at
    return F.conv(F.substr(digest, F.pmod(place, F.lit(64)) * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _same_form(value: Column, digest: Column) -> Column:
    """Each digit and letter replaced by another; hexadecimal stays hexadecimal."""
    hexadecimal = value.rlike("^(?=.*[a-f])(?=.*[0-9])[0-9a-f]{8,}$")

    def other(c: Column, k: Column) -> Column:
        n = _number(digest, k)
        return (
            F.when(hexadecimal, F.substr(F.lit("0123456789abcdef"), F.pmod(n, F.lit(16)) + 1, F.lit(1)))
            .when(c.rlike(r"^\d$"), F.pmod(n, F.lit(10)).cast("string"))
            .when(c.rlike(r"^\p{Lu}$"), F.char(F.pmod(n, F.lit(26)) + 65))
            .when(c.rlike(r"^\p{L}$"), F.char(F.pmod(n, F.lit(26)) + 97))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(value, ""), other), "")


def _name(word: Column, digest: Column, syllables: int) -> Column:
    """An invented name of the same gender and script."""
    small = F.lower(word)
    gender = F.when(small.isin(FEMALE), "female").when(small.isin(MALE), "male").otherwise("family")

    def built(script: str) -> Column:
        parts = F.array(*map(F.lit, SYLLABLES[script]))
        pick = [F.get(parts, F.pmod(_number(digest, k), F.lit(len(SYLLABLES[script])))) for k in range(syllables)]
        ending = F.create_map(*(F.lit(x) for pair in ENDINGS[script].items() for x in pair))[gender]
        return F.initcap(F.concat(*pick, ending))

    return F.when(word.rlike(r"\p{IsCyrillic}"), built("cyrillic")).otherwise(built("latin"))


def replacement(value: Column, key: str, attempt: int) -> Column:
    """The replacement of a value, drawn for the given attempt."""
    kind = _kind(value)
    seed = F.concat(F.lit(f"{key}|{attempt}|"), value)
    digest = F.concat(F.sha2(seed, 256), F.sha2(F.concat(seed, F.lit("|")), 256))
    host = F.sha2(F.concat_ws("|", F.lit(key), F.lower(F.substring_index(value, "@", -1))), 256)
    digits = F.concat(F.substr(value, F.lit(1), F.lit(1)), F.substr(_same_form(value, digest), F.lit(2), F.length(value) - 2))
    bare = F.translate(digits, " -", "")
    check = F.get(
        F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: F.call_function("luhn_check", F.concat(bare, d.cast("string")))),
        F.lit(0),
    )
    # Few values have the form of a short one, so later attempts add digits.
    more = F.translate(F.substr(F.sha2(F.concat(F.lit("+"), seed), 256), F.lit(1), F.lit(max(attempt - 1, 0))), "abcdef", "012345")
    return (
        F.when(kind == "email", F.concat(
            _same_form(F.substring_index(value, "@", 1), digest), more, F.lit("@"),
            F.translate(F.substr(host, F.lit(1), F.lit(10)), "0123456789", "ghijklmnop"), F.lit(".example.com"),
        ))
        .when(kind == "address", F.concat_ws(".", *((F.pmod(_number(digest, k), F.lit(254)) + 1).cast("string") for k in range(4))))
        .when(kind == "card", F.concat(digits, check.cast("string")))
        .when(kind == "name", _name(value, digest, 3 + attempt))
        .otherwise(F.concat(_same_form(value, digest), more))
    )


def _draw(values: DataFrame, key: str, work: Scratch) -> DataFrame:
    """``(value, new)`` for the distinct ``values``, every ``new`` unlike all others and all values."""
    tasks = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Drawing is slow for its few bytes, so it is dealt out by number.
    still, settled, attempt = values.repartition(tasks, "value"), None, 0
    while True:
        drawn = work.table(still.withColumn("new", replacement(F.col("value"), key, attempt)), f"drawn-{attempt}")
        used = values.select(F.col("value").alias("new"))
        used = used if settled is None else used.union(settled.select("new"))
        first = F.row_number().over(Window.partitionBy("new").orderBy("value")) == 1
        fresh = drawn.withColumn("first", first).where("first").drop("first").join(used.distinct(), "new", "left_anti")
        fresh = work.table(fresh.select("value", "new"), f"fresh-{attempt}")
        settled = fresh if settled is None else settled.union(fresh)
        still = drawn.join(fresh, "value", "left_anti").select("value")
        if still.isEmpty():
            return settled
        attempt += 1


def _mentions_replaced(text: Column, names: Column) -> Column:
    """``text`` with every word that the map ``names`` lists replaced."""

    def filled(words: Column) -> Column:
        def new(k: Column) -> Column:
            word = F.get(words, k)
            return F.coalesce(F.try_element_at(names, word), word, F.lit(""))

        return F.array_join(F.transform(F.split(text, MENTION, -1), lambda part, k: F.concat(part, new(k))), "")

    # The words are found once per text, not once per word.
    return F.transform(F.array(F.regexp_extract_all(text, F.lit(MENTION), F.lit(0))), filled)[0]


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with every match of :data:`PATTERNS` in column ``text`` replaced, and every other
    mention of the names among them.

    ``key`` is secret: without it replacements cannot be traced back.  All other columns, whatever
    their names, the order of columns and the number of rows stay.  Null, empty and clean texts stay
    as they are, repeated texts get the same result, and an empty table stays empty.
    """
    work = Scratch(docs.sparkSession, "surrogates")
    body, columns = F.col(text), docs.columns
    held = F.coalesce(body.rlike(HINT) & body.rlike(FOUND), F.lit(False))
    # Helper columns beside the table's own: longer than any of its names.
    digest, new_parts, names = (f"{stem}_{'_' * max(map(len, columns))}" for stem in ("digest", "parts", "names"))

    texts = docs.where(held).select(F.sha2(body, 256).alias("digest"), F.regexp_extract_all(body, F.lit(FOUND), F.lit(0)).alias("found"))
    texts = work.table(texts.groupBy("digest").agg(F.first("found").alias("found")), "texts")
    matches = texts.select("digest", F.posexplode("found").alias("at", "match")).withColumn("kept", F.regexp_extract("match", KEPT, 0))
    whole = F.substr("match", F.length("kept") + 1)
    # A secret can look like a name, but has no title before it.
    named = whole.rlike(NAME) & F.col("kept").rlike(f"^{TITLES}$")
    matches = work.table(
        matches.select("digest", "at", "kept", named.alias("named"), F.posexplode(F.when(whole.rlike(NAME), F.split(whole, " ")).otherwise(F.array(whole))).alias("word", "value"))
        .withColumn("kept", F.when(F.col("word") == 0, F.col("kept")).otherwise(" ")),
        "matches",
    )
    new = work.table(_draw(work.table(matches.select("value").distinct(), "values"), key, work), "new")
    known = F.collect_list(F.when(F.col("named"), F.struct("value", "new")))
    filled = work.table(
        matches.join(new, "value").groupBy("digest", "at")
        .agg(
            F.array_join(F.array_sort(F.collect_list(F.struct("word", F.concat("kept", "new").alias("new"))))["new"], "").alias("new"),
            known.alias("known"),
        )
        .groupBy(F.col("digest").alias(digest))
        .agg(
            F.array_sort(F.collect_list(F.struct("at", "new"))).alias(new_parts),
            F.map_from_entries(F.array_distinct(F.flatten(F.collect_list("known")))).alias(names),
        ),
        "filled",
    )
    # The text between the matches, each part followed by the replacement of the match after it.
    between = F.transform(
        F.split(body, FOUND, -1), lambda part, k: F.concat(part, F.coalesce(F.get(F.col(new_parts), k)["new"], F.lit("")))
    )
    changed = docs.where(held).withColumn(digest, F.sha2(body, 256)).join(filled, digest).withColumn(text, F.array_join(between, ""))
    mentioned = F.when(F.size(names) == 0, body).otherwise(_mentions_replaced(body, F.col(names)))
    return docs.where(~held).select(*columns).union(changed.withColumn(text, mentioned).select(*columns))
