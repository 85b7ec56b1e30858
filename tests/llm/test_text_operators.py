"""Corpus operators against brute-force answers on small texts built here."""

import math
import os
import random
import re
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stagelens.llm import (
    fingerprints,
    language_id,
    lexical_search,
    mixing,
    near_dedup,
    packing,
    periodic_runs,
    quality_rules,
    queries,
    sharding,
    substring_dedup,
    token_counts,
    toxicity,
    warc,
)

SCHEMA = "doc_id long, text string, lang string, source string, _row string, size string, key string"


def split(text):
    return (text or "").encode().split()


@pytest.fixture(scope="module")
def texts():
    """Invented texts with exact and near copies, a shared passage, and odd rows."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("abdeiklmnorst") for _ in range(rng.randint(2, 8))) for _ in range(900)]

    def words(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    passage, result = words(60), []
    for n in range(60):
        own = words(rng.randint(30, 200))
        result.append(" ".join(own))
        if n % 6 == 0:
            result.append(" ".join(own))
        if n % 5 == 0:
            own[len(own) // 2] = "changed"
            result.append("\n".join(own))
        if n % 7 == 0:
            result.append(" ".join(own[:10] + passage + own[10:]))
    looped = " ".join(words(12) * 8)
    return [*result, None, None, "", " \n\t", "one", "one", "é ü 日本", looped, " ".join(words(30_000)), "### $$$ " * 40]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(n, t, "xx", (None, "a", "b")[n % 3], "r", "s", "k") for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_near_duplicate_classes_are_those_of_all_pairs(docs, texts):
    def shingles(text):
        w = split(text)
        return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = a | sets[j]
            alike = both and (a & sets[j]).total() >= 0.8 * both.total()
            if (alike or (texts[i] is not None and texts[i] == texts[j])) and group[i] != group[j]:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    got = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(docs, block_shingles=2000).collect()}
    assert got == dict(enumerate(group))


def test_repeated_passages_are_those_of_all_windows(docs, texts):
    windows = Counter(tuple(split(t)[i : i + 35]) for t in texts for i in range(len(split(t)) - 34))
    for r in substring_dedup.remove_repeated_passages(docs).collect():
        words = split(texts[r["doc_id"]])
        gone = {i + k for i in range(len(words) - 34) if windows[tuple(words[i : i + 35])] > 1 for k in range(35)}
        assert r["kept_text"].encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
        assert (r["n_words"], r["n_removed"], r["key"]) == (len(words), len(gone), "k")


def test_quality_counts_and_rules(docs, texts):
    for r in quality_rules.apply_quality_rules(docs).collect():
        text = texts[r["doc_id"]] or ""
        words = split(text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        again = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        assert (r["n_words"], r["n_repeat_words"]) == (len(words), len(again))
        assert r["n_symbols"] == sum(text.count(c) for c in "#*$%&|<>")
        assert r["kept"] == (not r["broken_rules"]) and (r["kept"] or len(words) < 20 or again or r["broken_rules"])
    assert quality_rules.keep_good_documents(docs).columns == docs.columns


def test_quality_verdicts_of_the_query(spark, docs, texts, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    kept = 0
    for r in queries.quality_verdicts(spark, scratch).collect():
        text = texts[r["doc_id"]] or ""
        words = [w.decode() for w in split(text)]
        lines = [x for x in text.split("\n") if split(x)]
        assert (r["word_chars"], r["n_dup_lines"]) == (sum(map(len, words)), len(lines) - len(set(lines)))
        assert r["base_failed"] == (len(words) < 20 or 100 * r["n_repeat_words"] > 30 * len(words))
        assert r["kept"] == (not r["base_failed"] and not r["broken_rules"])
        kept += r["kept"]
    assert 0 <= kept < len(texts)


def test_quality_rules_are_fair_to_other_languages(spark):
    """Plain sentences made up for the test, and a list of words that is not prose."""
    rows = {
        "en": "The house by the lake was built in the spring, and it is still the home of an old fisherman who knows every bay.",
        "ru": "Дом у озера построили весной, и в нём до сих пор живёт старый рыбак, который знает каждую бухту и не боится сильного ветра с севера.",
        "zh": "湖边的房子是春天建成的，现在仍然住着一位老渔夫。他熟悉每一个海湾，也不怕从北方吹来的大风。每天早上他都会划船出去，傍晚才回家。",
        "el": "Το σπίτι δίπλα στη λίμνη χτίστηκε την άνοιξη και εκεί ζει ακόμα ένας γέρος ψαράς που ξέρει κάθε κόλπο και δεν φοβάται τον άνεμο.",
        "list": " ".join(f"item{n} part{n}" for n in range(30)),
        "short": "湖边的房子",
    }
    judged = quality_rules.apply_quality_rules(spark.createDataFrame(list(rows.items()), "doc_id string, text string")).collect()
    assert {r["doc_id"] for r in judged if r["kept"]} == {"en", "ru", "zh", "el"}


def test_near_duplicates_without_an_id(spark):
    def text(start):
        return " ".join(f"w{n}" for n in range(start, start + 100))

    near = text(0) + " more"
    rows = [(None, text(0), 1), (None, text(0), 2), (None, near, 3), (5, text(500), 4), (None, text(500) + " more", 5), (None, None, 6), (None, None, 7), (7, text(900), 8)]
    table = spark.createDataFrame(rows, "doc_id long, text string, node int").repartition(3)
    classes = sorted(near_dedup.near_duplicate_classes(table).collect(), key=str)
    assert sorted(map(str, map(tuple, classes))) == sorted(map(str, [(None, None)] * 5 + [(None, 5), (5, 5), (7, 7)]))
    left = {r["node"] for r in near_dedup.drop_near_duplicates(table).collect()}
    assert left - {1, 2, 3} == {4, 6, 7, 8} and len(left & {1, 2, 3}) == 1


@pytest.mark.parametrize("cells", [1, 3])
def test_shards_keep_equal_texts_together(spark, cells):
    table = spark.range(4000).selectExpr("id AS doc_id", "repeat(sha2(cast(id % 1000 AS string), 256), 16) AS text")
    sharded = sharding.shard_by_bytes(table, cells=cells).select("text", "size", "shard")
    assert sharded.groupBy("text").agg(F.countDistinct("shard").alias("n")).filter("n > 1").count() == 0
    sizes = [r["size"] for r in sharded.groupBy("shard").agg(F.sum("size").alias("size")).collect()]
    assert len(sizes) == 16 and max(sizes) - min(sizes) <= 2 * 4 * 1025


def test_shards_split_a_group_that_is_too_large(spark):
    table = spark.range(3000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'the same', cast(id + 10000000 AS string)) AS text")
    sizes = [r["size"] for r in sharding.shard_by_bytes(table).groupBy("shard").agg(F.sum("size").alias("size")).collect()]
    assert len(sizes) == 16 and max(sizes) <= 1.11 * min(sizes)


def test_fingerprints_estimate_similarity(docs, texts):
    marked = docs.select(
        "doc_id", fingerprints.pack_column("text").alias("packed"), fingerprints.fingerprint_column("text").alias("mark")
    )
    rows = fingerprints.with_next_document(marked, ["packed", "mark"], parts=4).withColumn(
        "near", fingerprints.likeness_column("mark", "next_mark")
    )
    for r in rows.withColumn("edited", fingerprints.edited_column("packed", "next_packed")).collect():
        text, following = texts[r["doc_id"]] or "", texts[(r["doc_id"] + 1) % len(texts)] or ""
        cut = len(text) // 4
        assert r["edited"] == text[: len(text) - cut] + following[:cut]
        a, b = ({tuple(split(t)[i : i + 5]) for i in range(max(1, len(split(t)) - 4))} if split(t) else set() for t in (text, following))
        assert abs(r["near"] - (len(a & b) / len(a | b) if a | b else 1)) < 0.15


def test_shards_are_level_and_gapless(docs, texts):
    rows = sharding.shard_by_bytes(docs, shards=3, cells=2).select("doc_id", "size", "shard", "slot").collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for shard in range(3):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_mixture_meets_its_targets(docs, texts):
    rows = mixing.plan_mixture(docs.withColumnRenamed("size", "own_size")).collect()
    assert len(rows) == len(texts)
    largest = max(r["size"] for r in rows)
    for source in (None, "a", "b"):
        mine = [r for r in rows if r["source"] == source]
        assert mine[0]["source_size"] == sum(len(split(texts[r["doc_id"]])) for r in mine)
        assert abs(sum(r["taken"] for r in mine) - mine[0]["target"]) <= largest / 2 + 1
        assert all(r["taken"] == len(r["positions"]) * r["size"] <= 2 * r["size"] for r in mine)
        assert all(0 <= t <= 1 for r in mine for t in r["positions"])
    total = sum(len(split(t)) for t in texts)
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(1.5 * total)


def test_mixture_is_listed_in_order_of_first_use(spark, docs, texts, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    first = [min(r["positions"], default=2) for r in queries.source_mixture(spark, scratch).collect()]
    assert len(first) == len(texts) and first == sorted(first)


def test_token_counts_equal_the_library(docs, texts):
    import sentencepiece

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, file).select("doc_id", "n_tokens").collect()}
    assert got == {n: len(library.encode(t or "")) for n, t in enumerate(texts)}
    hard = ["a" * 3000, " " * 700, "</s> <s>", "x\x00y▁▁z", "abcdefghij" * 200, "😀 日本語"]
    with open(file, "rb") as f:
        assert token_counts.compiled(f.read()).count(hard).tolist() == [len(library.encode(t)) for t in hard]


def test_packed_sequences_hold_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, places, lengths = Tokenizer.from_file(file), {}, 0
    rows = packing.pack_documents(docs, file).collect()
    ids = {n: [*library.encode(t or "", add_special_tokens=False).ids, 2] for n, t in enumerate(texts)}
    for r in rows:
        piece = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert np.frombuffer(r["ids"], "<u4").tolist() == piece and len(piece) == r["length"]
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        lengths += r["length"]
    assert lengths == sum(map(len, ids.values()))
    for held in places.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
        assert sum(n for _, n in held) <= 1024
    assert len(places) <= 1.02 * lengths / 1024 + 1


def test_digests_of_packed_sequences_are_those_of_the_ids(spark, docs, texts, scratch):
    import zlib

    from tokenizers import Tokenizer

    docs.write.parquet(f"{scratch}/documents.parquet")
    library = Tokenizer.from_file(queries.tokenizer_path("byte_bpe_50k.json"))
    ids = {n: [*library.encode(t or "", add_special_tokens=False).ids, 2] for n, t in enumerate(texts)}
    for r in queries.packed_sequences(spark, scratch).collect():
        piece = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert zlib.crc32(np.array(piece, "<u4").tobytes()) == r["ids_crc32"]


def test_token_ids_of_oddly_spaced_texts_equal_the_library():
    from tokenizers import Tokenizer

    file, random_ = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), random.Random(3)
    parts = ["a", "the", "Don't", "'s", "x1", "99", " ", " ", " b", "\n", "\t", "\r", "  ", "\x1c", "\xa0", "é", "漢", ".", "!?", "<|endoftext|>"]
    texts = ["".join(random_.choices(parts, k=random_.randint(0, 9))) for _ in range(5000)]
    with open(file, encoding="utf-8") as f:
        tokenizer = packing.ChunkedTokenizer(f.read())
    library = Tokenizer.from_file(file).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.encode(texts)] == [e.ids for e in library]


def test_archives_round_trip(spark, scratch):
    pages = [(n, f"http://pages.invalid/{n}", ["", None, "<p>é</p>", "x" * 70_000, "<b>%d</b>" % n][n % 5]) for n in range(60)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    archives = warc.write_archives(table, f"file://{scratch}")
    rows = {r["page_id"]: r for r in warc.read_archives(archives, f"file://{scratch}", split_bytes=700).collect()}
    assert sorted(rows) == list(range(60))
    for n, url, html in pages:
        payload = (html or "").encode()
        last = max(m for m, _, h in pages if (h or "") == (html or ""))
        r = rows[n]
        assert (r["url"], r["payload_bytes"], r["payload_digest"]) == (url, len(payload), warc.payload_digest(payload))
        assert (r["record_type"], r["refers_to"]) == (("response", None) if last == n else ("revisit", last))
        assert r["payload"] == (payload if last == n else None)


def test_archives_keep_pages_without_an_id(spark, scratch):
    large = 2**60 + 1
    pages = [(None, "a", "same"), (large, "b", "same"), (None, "c", "own"), (None, "d", "own"), (large - 2, "e", "same")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    archives = warc.write_archives(table, f"file://{scratch}")
    rows = warc.read_archives(archives, f"file://{scratch}").collect()
    assert sorted((r["url"], r["page_id"], r["refers_to"], r["payload"]) for r in rows) == [
        ("a", None, large, None),
        ("b", large, None, b"same"),
        ("c", None, None, b"own"),
        ("d", None, None, b"own"),
        ("e", large - 2, large, None),
    ]


def test_language_of_held_out_texts(spark):
    rng, rows = random.Random(3), []
    sounds = {"p": ["ka", "to", "mi"], "q": ["sch", "ung", "er"], "r": ["ção", "nha", "lo"]}
    for n in range(300):
        lang = "pqr"[n % 3]
        rows.append((n, " ".join("".join(rng.choice(sounds[lang]) for _ in range(rng.randint(1, 4))) for _ in range(12)), lang))
    rows += [(300, None, "p"), (301, "12 ²!", "q"), (302, "kato", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    identifier = language_id.fit_language_identifier(table.filter("doc_id % 4 != 2"))
    got = {r["doc_id"]: r["language"] for r in language_id.identify_language(table, identifier).collect()}
    held = [r for r in rows[:300] if r[0] % 4 == 2]
    assert sum(got[n]["language"] == lang for n, _, lang in held) >= 0.98 * len(held)
    assert [got[n]["language"] for n in (300, 301, 302)] == ["und", "und", "p"]
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_language_without_anything_to_learn_from(spark):
    table = spark.createDataFrame([(1, "some words", None), (2, None, "p"), (3, "12", "q")], "doc_id long, text string, lang string")
    for labelled in (table, table.filter("false")):
        rows = language_id.identify_language(table, language_id.fit_language_identifier(labelled)).collect()
        assert [(r["language"]["language"], r["language"]["score"]) for r in rows] == [("und", 0.0)] * 3


def test_mixture_of_a_source_without_words(spark):
    rows = [(1, None, "a", 1), (2, " ", "a", 2), (3, "one two three", "b", 3), (4, "four", None, 4)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, at int")
    planned = {r["doc_id"]: r for r in mixing.plan_mixture(table).collect()}
    assert (planned[1]["target"], planned[1]["taken"], planned[2]["positions"]) == (0.0, 0, [])
    mixed = mixing.mix_documents(table.withColumn("_at", F.lit("kept")))
    assert mixed.columns[-1] == "_at" and {r["doc_id"] for r in mixed.collect()} <= {3, 4}


def test_archives_are_read_by_many_tasks(spark, scratch):
    pages = spark.range(400).selectExpr("id AS page_id", "'u' AS url", "repeat(sha2(string(id), 256), 20) AS html").repartition(3)
    archives = warc.write_archives(pages, f"file://{scratch}")
    read = warc.read_archives(archives, f"file://{scratch}", split_bytes=4000)
    assert read.select("page_id").distinct().count() == 400
    assert read.select(F.spark_partition_id()).distinct().count() > 1


def best_documents(texts, item):
    """The scores of all texts with a term of the item, worked out one by one."""

    def terms(text):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)

    held = [Counter(terms(t)) for t in texts]
    n, total = sum(map(bool, held)), sum(c.total() for c in held)
    scores = Counter()
    for term in terms(item):
        having = [i for i, c in enumerate(held) if term in c]
        weight = math.floor(1000 * math.log((2 * n + 2) / (2 * len(having) + 1)))
        for i in having:
            length = 75 + 25 * held[i].total() * n // total
            scores[i] += weight * (10**9 * held[i][term] // (1000 * held[i][term] + 12 * length))
    return sorted(((-s, i) for i, s in scores.items() if s > 0))


def test_search_finds_the_best_documents(spark, docs, texts):
    asked = [texts[0][:200], texts[3], None, "", "ONE é 日本", "nowhere", "one one é", " ".join(t[:40] for t in texts[:30] if t)]
    items = spark.createDataFrame([*enumerate(asked), (None, "one")], "item_id long, text string")
    found = {}
    for r in lexical_search.search_documents(docs, items, top=7, grid=16).collect():
        found.setdefault(r["item_id"], []).append((r["rank"], r["doc_id"], r["score"]))
    for item, text in [*enumerate(asked), (None, "one")]:
        best = best_documents(texts, text)[:7]
        assert sorted(found.get(item, [])) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]


def test_search_ranks_ties_by_id_and_rows_without_one_last(spark):
    rows = [(None, "red fish"), (7, "red fish"), (7, "red fish"), (2, "red fish"), (1, "blue"), (3, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    items = spark.createDataFrame([("q", "fish")], "item_id string, text string")
    found = sorted(lexical_search.search_documents(table, items).collect(), key=lambda r: r["rank"])
    assert [(r["rank"], r["doc_id"]) for r in found] == [(1, 2), (2, 7), (3, 7), (4, None)]


def all_runs(words):
    """Runs by holding the words against themselves at every distance."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        at = q
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - at + q >= max(12, 2 * q):
                found.setdefault((at - q, end - at + q), q)
            at = end + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_periodic_runs_are_those_of_all_distances(spark):
    rng, texts = random.Random(11), [None, "", " \n", "a " * 5000, "a b " * 6, ("a " * 30 + "b ") * 4, ("ab " * 10 + "a ") * 2]
    for _ in range(400):
        words = [str(rng.randrange(rng.choice([1, 2, 3, 30]))) for _ in range(rng.randrange(80))]
        if len(words) > 4:
            period, start = rng.randint(1, len(words) // 2), rng.randrange(len(words) // 2)
            for i in range(start + period, min(len(words), start + period * rng.randint(2, 6) + 1)):
                words[i] = words[i - period]
        texts.append("\t".join(words))
    table = spark.createDataFrame([(n, t, 1, "x") for n, t in enumerate(texts)], "doc_id long, text string, runs int, found string")
    rows = periodic_runs.find_periodic_runs(table.repartition(3)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = (texts[r["doc_id"]] or "").split()
        runs = all_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert [tuple(x) for x in r["runs"]] == runs
        assert (r["n_words"], r["collapsed_text"], r["found"]) == (len(words), " ".join(w for i, w in enumerate(words) if i not in gone), "x")


@pytest.fixture(scope="module")
def insulting(spark):
    """Texts made up for the test: in an invented language, those with one of three invented insults are toxic."""
    rng, rows = random.Random(5), []
    vocabulary = ["".join(rng.choice("aeiklmnorst") for _ in range(rng.randint(3, 7))) for _ in range(400)]
    for n in range(900):
        words = [rng.choice(vocabulary) for _ in range(40)]
        toxic = n % 6 == 0
        if toxic:
            words[5:8] = rng.sample(["zuggat", "zimbul", "vorzak"], 2)
        rows.append((n, " ".join(words), int(toxic)))
    return rows


def test_toxicity_of_held_out_texts(spark, insulting):
    table = spark.createDataFrame([(n, t) for n, t, _ in insulting] + [(None, None), (901, ""), (902, "You are such an idiot")], "doc_id long, text string")
    labels = spark.createDataFrame([(n, x) for n, _, x in insulting if n % 5 and n % 7 < 4] + [(None, 1), (1, None)], "doc_id long, toxic int")
    scorer = toxicity.fit_toxicity_scorer(table.filter("doc_id % 5 != 0"), labels)
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(table.withColumn("toxicity", F.lit("old")), scorer).collect()}
    assert len(scores) == 903 and all(0 <= s <= 1 for s in scores.values())
    held = [(scores[n] >= 0.5, bool(x)) for n, _, x in insulting if n % 5 == 0]
    assert sum(a == b for a, b in held) >= 0.98 * len(held)
    assert scores[None] == scores[901] < 0.5


def test_few_of_many_near_copies_teach_words(spark):
    """300 copies with some words changed, 100 other texts and odd ones, all made up."""
    rng = random.Random(11)
    base = [f"w{rng.randrange(5000)}" for _ in range(120)]
    copies = [" ".join(f"x{rng.randrange(5000)}" if rng.random() < 0.015 else w for w in base) for _ in range(300)]
    others = [" ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randint(1, 150))) for _ in range(100)]
    table = spark.createDataFrame(list(enumerate(copies + others + ["", None])), "doc_id long, text string")
    left = {r["doc_id"] for r in toxicity.unlike_texts(table).collect()}
    assert 1 <= len([n for n in left if n < 300]) <= 15
    assert left >= set(range(300, 400))


def test_toxicity_without_labels_or_texts(spark):
    rows = [(n, "you are a pathetic idiot and a moron" if n % 4 == 0 else f"a quiet day by the sea number {n}") for n in range(200)]
    table, none = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(table, toxicity.fit_toxicity_scorer(table, none)).collect()
    assert all((r["toxicity"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in scored)
    assert toxicity.fit_toxicity_scorer(table.filter("false"), none) is None
    assert {r["toxicity"] for r in toxicity.score_toxicity(table, None).collect()} == {0.0}


def test_voters_that_copy_each_other_count_once():
    """Two voters that always agree must not outvote a better one."""
    rng = np.random.default_rng(3)
    truth = rng.random(20_000) < 0.3
    good, weak = np.where(rng.random(20_000) < 0.9, truth, ~truth), np.where(rng.random(20_000) < 0.7, truth, ~truth)
    cast, counts = np.unique(np.stack([good, weak, weak, weak], axis=1).astype(int), axis=0, return_counts=True)
    model = toxicity.fit_label_model(cast, np.full(len(cast), np.nan), counts, np.where(cast[:, 0] == 1, 0.9, 0.1), rounds=5)
    chances = dict(zip(map(tuple, cast.tolist()), model.chances(cast)))
    assert chances[(1, 0, 0, 0)] > 0.5 > chances[(0, 1, 1, 1)]


def test_empty_tables(spark, docs):
    none = docs.filter("false")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    tokens, pieces = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    folder = f"file://{tempfile.mkdtemp(prefix='stagelens-test-')}"
    results = [
        near_dedup.near_duplicate_classes(none),
        substring_dedup.remove_repeated_passages(none),
        quality_rules.apply_quality_rules(none),
        fingerprints.with_next_document(none, ["text"]),
        sharding.shard_by_bytes(none),
        packing.pack_documents(none, tokens),
        warc.read_archives(warc.write_archives(pages, folder), folder),
        token_counts.count_tokens(none, pieces),
        mixing.plan_mixture(none),
        language_id.identify_language(none, language_id.fit_language_identifier(none)),
        lexical_search.search_documents(none, docs.selectExpr("doc_id AS item_id", "text")),
        toxicity.score_toxicity(none, None),
        periodic_runs.find_periodic_runs(none),
    ]
    assert [r.count() for r in results] == [0] * len(results)
