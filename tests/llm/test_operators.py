"""Each operator against a brute-force version on small rows made up here, odd rows included."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salesdesk.llm import curve, encoding, language_model, nearest, rules, simhash, surrogates, warc
from salesdesk.llm.subwords import SubwordClassifier
from salesdesk.llm.toxicity import ToxicityClassifier

DOCS = "doc_id long, text string, ids string, `_text` string"


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up texts: null, empty, blank, repeated rows, a null id, a very long one, odd characters.
    long = " ".join(f"w{k % 977}" for k in range(30_000))
    rows = [
        (1, None), (2, ""), (3, " \n\t "), (4, "One two three four"), (4, "One two three four"), (None, "no id here"),
        (5, long), (6, "naïve café \U0001f600\U0001f600  double  space\n\nline"), (7, "<|endoftext|> a\x00b"), (8, "x" * 5000),
    ]
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_encoding_equals_tiktoken_and_decodes_to_the_text(docs, nothing, tokenizers):
    import tiktoken

    from salesdesk.llm.vocabulary import read_ranks

    path = f"{tokenizers}/byte_bpe_multi_50k.tiktoken"
    plain = tiktoken.Encoding("plain", pat_str=curve.PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    coded = encoding.encode(docs, "text", path, into="codes")
    both = encoding.token_offsets(encoding.decode(coded, "codes", path), "codes", path)
    for row in both.collect():
        text = row.text or ""
        assert list(row.codes) == plain.encode_ordinary(text) and bytes(row.decoded) == text.encode()
        assert [o.after for o in row.offsets][-1:] == ([len(text)] if text else [])
        assert all(o.first < o.after for o in row.offsets)
    assert encoding.encode(nothing, "text", path, into="codes").count() == 0
    with pytest.raises(ValueError):
        encoding.encode(docs, "text", path)


def test_packing_cuts_every_document_into_gapless_sequences(docs, nothing, tokenizers):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    pieces = curve.pack(docs, f"{tokenizers}/byte_bpe_50k.json", length=64).collect()
    want = Counter()
    for row in docs.collect():
        want.update([(row.doc_id, *tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0)])
    got, held = Counter(), []
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        held += np.frombuffer(p.ids, "<u4").tolist()
        if p.start + p.length == p.doc_tokens:
            got.update([(p.doc_id, *held)])
            held = []
    assert got == want
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence)
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 64
    assert curve.pack(nothing, f"{tokenizers}/byte_bpe_50k.json").count() == 0


def test_hilbert_key_visits_each_cell_once_in_single_steps():
    cells = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    key = curve.hilbert_key(cells, bits=3)
    assert sorted(key) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(key)], axis=0)).sum(1) == 1).all()


def _components(values):
    values = sorted(values)
    label = {v: v for v in values}
    moved = True
    while moved:
        moved = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= 2 and label[b] < label[a]:
                    label[a], moved = label[b], True
    return label


@pytest.mark.parametrize("crowd", [1, 64])
def test_links_connect_all_fingerprints_within_two_bits(spark, monkeypatch, crowd):
    from salesdesk.operators.components import connected_components
    from salesdesk.scratch import Scratch

    monkeypatch.setattr(simhash, "CROWD", crowd)
    chance, values = np.random.default_rng(3), set()
    for _ in range(25):
        value = int(chance.integers(0, 2**63))
        for _ in range(8):
            values.add(value)
            for bit in chance.integers(0, 63, chance.integers(1, 5)):
                value ^= 1 << int(bit)
    prints = spark.createDataFrame([(v,) for v in values], "fp long")
    links = simhash._links(prints, Scratch(spark, "test-links"))
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    want = _components(values)
    assert {v: found.get(v, v) for v in values} == want and len(set(want.values())) < len(values)


def test_near_duplicates_of_odd_rows(docs, nothing):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    blank = {r.component_id for r in rows if r.doc_id in (1, 2, 3)}
    assert blank == {1} and {r.fingerprint for r in rows if r.doc_id in (1, 2, 3)} == {"0" * 16}
    assert simhash.near_duplicates(nothing).count() == 0


def test_top_k_equals_brute_force(spark):
    chance = np.random.default_rng(5)
    base = chance.normal(size=(40, 12))
    rows = [(i, (base[i % 40] + (i % 3) * 0.01).tolist(), "clash") for i in range(600)]
    odd = [(9001, None, "x"), (9050, [float("nan")] * 12, "x"), (9100, [None] * 12, "x"), (None, [1.0] * 12, "x"), (9150, [1.0], "x")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string").repartition(3)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest.top_k(df, F.col("vec_id") % 50 == 0, 5).collect()}
    whole = np.floor(256 * np.array([v for _, v, _ in rows])).astype(np.int64)
    for query in range(0, 600, 50):
        scores = whole @ whole[query]
        order = [int(j) for j in np.lexsort((np.arange(600), -scores)) if j != query][:5]
        assert [got[query, k + 1] for k in range(5)] == [(j, int(scores[j])) for j in order]
    assert len(got) == 60
    assert nearest.top_k(df.where("false"), F.col("vec_id") % 50 == 0, 5).count() == 0


@pytest.mark.parametrize("spread, most", [(3.0, 0.3), (0.0, 0.75)])
def test_lists_are_left_early(spread, most):
    """Few entries are read when few components matter, and not all of them for even vectors."""
    chance = np.random.default_rng(8)
    vectors = (chance.normal(size=(6_000, 32)) * 300 * np.exp(-spread * np.arange(32) / 8)).astype(np.int64)
    vectors[7], vectors[11] = 0, vectors[4_000]
    ids = chance.permutation(6_000)
    best, read, at, block = nearest._Best(ids[:20], vectors[:20], 5), 0, 0, nearest.FIRST_BLOCK
    while at < len(ids):
        read += nearest._search(best, ids[at : at + block], vectors[at : at + block])
        at, block = at + block, min(2 * block, nearest.BLOCK)
    assert 0 < read < most * 20 * vectors.size
    for query in range(20):
        scores = vectors @ vectors[query]
        order = [j for j in np.lexsort((ids, -scores)) if j != query][:5]
        assert best.found[query][0].tolist() == ids[order].tolist()
        assert best.found[query][1].tolist() == scores[order].tolist()


def test_search_of_huge_components_is_exact():
    """Products beyond the exact range of doubles are compared as integers."""
    vectors = np.array([[2**30, 1], [2**30, 2], [2**30, 3], [-(2**30), 9]], np.int64)
    best = nearest._Best(np.array([0]), vectors[:1], 2)
    nearest._search(best, np.arange(4), vectors)
    assert best.found[0][0].tolist() == [2, 1] and best.found[0][1].tolist() == [2**60 + 3, 2**60 + 2]


def test_archives_ignore_records_inside_payloads(spark, tmp_path):
    # Made-up pages that contain whole WARC records; small blocks spread a file over many tasks.
    inner = "x" * 50 + "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 7\r\n\r\nabcdefg\r\n\r\n" + "é" * 30
    rows = [(i, f"http://a/{i}\r\nX: 1", inner * (i % 4) + str(i) if i % 5 else ("same" * 40 if i % 2 else None)) for i in range(200)]
    pages = spark.createDataFrame([*rows, (None, None, "no id")], "page_id long, url string, html string")
    warc.write_archives(warc.plan_revisits(pages).coalesce(2), f"{tmp_path}/w")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        found = warc.read_archives(spark, f"{tmp_path}/w", payloads=True).select(
            "*", warc.field("WARC-Record-ID").alias("id"), warc.field("WARC-Refers-To").alias("to")
        )
        # Files are cut elsewhere when the result is computed.
        spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
        found = found.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    stored = {f"<urn:page:{i if i is not None else ''}>": (html or "").encode() for i, _, html in [*rows, (None, None, "no id")]}
    assert len(found) == 201 and {r.to for r in found} == {None, "<urn:page:5>"}
    for row in found:
        assert bytes(row.payload) == (b"" if row.to else stored[row.id])
        assert row.payload_sha256 == hashlib.sha256(row.payload).hexdigest()


def test_quality_counts_equal_brute_force(docs, nothing):
    trusted = docs.where("doc_id = 5").select("doc_id")
    for row in rules.apply_rules(docs, trusted).join(docs.dropDuplicates(["doc_id"]), "doc_id").collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert rules.apply_rules(nothing, trusted).count() == 0


def test_quality_ratios_count_every_trusted_document(spark):
    df = spark.range(25_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("word "), F.col("id") % 7).alias("text"))
    assert set(rules.fit_ratios(df, df.select("doc_id"))) == {0.0}


def test_surrogates_are_distinct_consistent_and_of_the_same_form(spark, docs, nothing):
    # Invented personal data and secrets.
    text = "Mr. John Smith (bo.b1@x.org, 25.86.162.211) paid 4111111111111111; password=e3b3ed3cc8548923d6, ask Mrs. Anna Smith"
    df = spark.createDataFrame([(1, text), (2, "again bo.b1@x.org and bo.b2@x.org"), (3, None), (4, "clean")], "doc_id long, text string")
    new = {r.doc_id: r.text for r in surrogates.replace_personal_data(df, "key").collect()}
    assert new[3] is None and new[4] == "clean" and "password=" in new[1]
    for value in ("John", "Smith", "Anna", "bo.b1@x.org", "25.86.162.211", "4111111111111111", "e3b3ed3cc8548923d6"):
        assert value not in new[1]
    mail = re.findall(r"\S+@[\w.]+\w", new[2])
    assert mail[0] in new[1] and len(set(mail)) == 2
    names = re.findall(r"Mrs?\. (\w+) (\w+)", new[1])
    assert names[0][1] == names[1][1] and names[0][0] != names[1][0]
    same = surrogates.replace_personal_data(docs, "key")
    assert same.columns == docs.columns and same.count() == docs.count()
    assert surrogates.replace_personal_data(nothing, "key").count() == 0


def test_surrogates_of_a_phone_number_end_before_the_next_value(spark):
    # Invented phone number, addresses, card number and social security number.
    phone, others = "+1 (826) 555-4081", ["190.137.223.204", "55.95.145.182", "10.1.2.3", "4111 1111 1111 1111", "523-45-6789"]
    df = spark.createDataFrame([(k, f"call {phone} {v} or {v}") for k, v in enumerate(others)] + [(9, f"call {phone}")], "doc_id long, text string")
    new = {r.doc_id: r.text for r in surrogates.replace_personal_data(df, "key").collect()}
    assert phone not in new[9]
    for k, value in enumerate(others):
        after = new[k].removeprefix(f"{new[9]} ").split(" or ")
        assert len(after) == 2 and after[0] == after[1] != value


def test_surrogates_of_values_with_few_forms_stay_distinct(spark):
    # Invented secrets and addresses: more short values than there are values of their form.
    mails = [f"{c}@x.org" for c in "abcdefghijklmnopqrstuvwxyz"]
    texts = [" ".join(mails), "password: ******** secret=-----1", "Mr. John Smith wrote, then Mr. Smith left"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = {r.doc_id: r.text for r in surrogates.replace_personal_data(df, "key").collect()}
    drawn = new[0].split(" ")
    assert len(set(drawn)) == 26 and not set(drawn) & set(mails)
    assert new[1].startswith("password: ******** secret=-----") and new[1] != texts[1]
    first, second = re.search(r"\w+ (\w+) wrote", new[2])[1], re.search(r"(\w+) left", new[2])[1]
    assert first == second


def test_language_model_counts_and_prefers_known_text(spark, docs, nothing):
    lines = [(i, f"the cat {['sat', 'ran', 'slept'][i % 3]} on the mat") for i in range(60)] + [(90, "mat the on cat the sat"), (91, "The CAT sat on the mat")]
    df = spark.createDataFrame(lines, "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score_texts(df, F.col("doc_id") >= 90).collect()}
    assert got[91].held_out and got[91].n_tokens == got[91].n_known == 7 and got[91].train_tokens == 60 * 7
    assert got[91].score > got[90].score and abs(got[91].base_score - got[90].base_score) < 1e-9
    assert got[91].base_score < got[91].score < 0
    assert language_model.score_texts(docs, F.lit(False)).count() == docs.count()
    assert language_model.score_texts(nothing, F.lit(False)).count() == 0


def test_language_model_learns_from_all_texts_however_they_are_split(spark):
    lines = [(i, f"the cat {['sat', 'ran', 'slept'][i % 3]} on the {['mat', f'rug{i}'][i % 2]}") for i in range(80)]
    df = spark.createDataFrame(lines, "doc_id long, text string")
    whole, split = (
        {r.doc_id: r.score for r in language_model.score_texts(rows, F.col("doc_id") % 7 == 2).collect()}
        for rows in (df.coalesce(1), df.repartition(8))
    )
    assert split == pytest.approx(whole, abs=1e-6)


@pytest.mark.parametrize("kind, label, limit", [(SubwordClassifier, "quality", 0.7), (ToxicityClassifier, "toxic", 0.3)])
def test_classifiers_on_held_out_documents(spark, docs, nothing, small_dir, kind, label, limit):
    folder = small_dir.replace("sf0.001", "sf0.1")
    table, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = kind.fit(table, labels.where(~held), label)
    scored = table.where(held).join(labels, "doc_id").select(label, (model.score(F.col("text")) >= limit).cast("int").alias("said"))
    assert scored.where(F.col(label) == F.col("said")).count() >= 0.97 * scored.count()
    right = scored.groupBy(label).agg(F.avg((F.col(label) == F.col("said")).cast("int")).alias("share")).collect()
    assert len(right) == 2 and min(r.share for r in right) >= 0.9
    odd = docs.select(model.score(F.col("text")).alias("s")).collect()
    assert len(odd) == docs.count() and all(0 <= r.s <= 1 for r in odd)
    assert nothing.select(model.score(F.col("text"))).count() == 0
    unlabelled = kind.fit(docs, labels.where("false"), label)
    assert {r.s for r in docs.select(unlabelled.score(F.col("text")).alias("s")).collect()} == {0.5}


def test_quality_scores_equal_brute_force(spark):
    # Made-up texts: trusted ones and others use different words; one trusted id is listed twice.
    rows = [(i, " ".join(f"{'good' if i % 3 else 'bad'}{(i * k) % 11}" + "," * (k % 2) for k in range(60))) for i in range(30)]
    df = spark.createDataFrame([*rows, (None, "no id"), (50, None)], "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in [*range(1, 30, 3), 1, None, 99]], "doc_id long")

    def buckets(text):
        tokens = spark.sql(f"SELECT regexp_extract_all('{text}', r'{rules.TOKEN}', 0)").first()[0] if text else []
        return [tuple(tokens[k : k + n]) for n in (1, 2) for k in range(len(tokens) - n + 1)] + [(t, None) for t in tokens[-1:]]

    def place(gram):
        return spark.range(1).select(F.pmod(F.xxhash64(*map(F.lit, gram)), F.lit(rules.BUCKETS))).first()[0]

    texts = {i: buckets(t) for i, t in [*rows, (None, "no id")]}
    known = {gram: place(gram) for gram in {g for own in texts.values() for g in own}}
    raw, good = (Counter(known[g] for i, own in texts.items() if i in ids for g in own) for ids in (texts, range(1, 30, 3)))
    all_raw, all_good = raw.total() + rules.BUCKETS, good.total() + rules.BUCKETS
    for row in rules.apply_rules(df, trusted).where("doc_id < 50").collect():
        own = [known[g] for g in texts[row.doc_id]]
        want = np.mean([np.log((good[b] + 1) / all_good) - np.log((raw[b] + 1) / all_raw) for b in own])
        assert row.score == pytest.approx(want) and row.kept == (not row.base_failed and want >= rules.THRESHOLD)
    plan = rules.apply_rules(df, trusted)._jdf.queryExecution().toString()
    assert "SortMergeJoin" not in plan and "Python" not in plan


def test_surrogates_reach_every_mention_of_a_name_and_no_other_column(spark):
    # Invented people.
    text = "Mr. John Smith wrote. John Smith left, Smith's dog stayed. Dr. Anna Jones came; Anna saw Blacksmith and the Joneses."
    rows = [(1, text, "mine", "own", "kept"), (2, "John and Smith are not known here", "mine", "own", "kept")]
    df = spark.createDataFrame(rows, "doc_id long, text string, _text string, _new string, digest string")
    out = surrogates.replace_personal_data(df, "key")
    new = {r.doc_id: r for r in out.collect()}
    assert out.columns == df.columns and {tuple(r)[2:] for r in new.values()} == {("mine", "own", "kept")}
    assert new[2].text == rows[1][1]
    words = re.fullmatch(r"Mr\. (\w+) (\w+) wrote\. (\w+) (\w+) left, (\w+)'s dog stayed\. Dr\. (\w+) (\w+) came; (\w+) saw Blacksmith and the Joneses\.", new[1].text).groups()
    assert words[:2] == words[2:4] and words[4] == words[1] and words[5] == words[7]
    assert not set(words) & {"John", "Smith", "Anna", "Jones"} and len(set(words)) == 4


def test_language_model_scores_equal_brute_force_however_files_are_cut(spark, tmp_path):
    # Made-up sentences.
    lines = [f"{['the', 'a'][i % 2]} {['cat', 'dog', 'cow'][i % 3]} {['sat', 'ran'][i * 7 % 5 % 2]} by {['mats', f'rug{i}'][i % 2]}" for i in range(90)]
    spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").repartition(6).write.parquet(f"{tmp_path}/docs")
    docs, held = spark.read.parquet(f"{tmp_path}/docs"), F.col("doc_id") % 7 == 2
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        scored = language_model.score_texts(docs, held)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
        got = {r.doc_id: r for r in scored.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    texts = [[*line.split(), None] for line in lines]
    learned = [t for i, t in enumerate(texts) if i % 7 != 2]
    words = Counter(w for t in learned for w in t)
    pairs = Counter(p for t in learned for p in zip([None, *t], t))
    total, known = words.total(), len(words)

    def parts(before, word, own=()):
        """The three estimates and the class of the word before, without the counts of the text ``own``."""
        w, b = words[word] - list(own).count(word), words[before] - list(own).count(before)
        p = pairs[before, word] - list(zip([None, *own], own)).count((before, word))
        return p / b if b else 0, w / total, 1 / (known + 1), int(np.ceil(np.log2(b + 1)))

    shares = Counter()
    for text in learned:
        for pair in zip([None, *text], text):
            after, overall, _, kind = parts(*pair, own=text)
            shares[kind, *(np.round(-10 * np.log10(x)) if x else -1 for x in (after, overall))] += 1
    frame = pd.DataFrame([(*k, n) for k, n in shares.items()], columns=["class", "after", "overall", "n"])
    mixture = language_model.learn_mixture(frame, known)
    for i, text in enumerate(texts):
        chances = [np.dot(mixture[kind], three) for *three, kind in (parts(*pair) for pair in zip([None, *text], text))]
        assert got[i].score == pytest.approx(np.log10(chances).sum())
        assert got[i].base_score == pytest.approx(sum(np.log10((words[w] + 1) / (total + known + 1)) for w in text))
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(text), sum(words[w] > 0 for w in text), total)
