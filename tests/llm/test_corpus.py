"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, secrets and pages here are made up for the tests.
"""

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from touchline.llm import (
    bpe, decontamination, exact_dedup, html_text, id_coder, language_id, near_dedup, page_samples, repeat_removal,
    secret_scan, sharding, text_arrays, token_files,
)

SCHEMA = "doc_id long, text string, n_words string, slot string"  # the last two clash with added names
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def words(r, n, size=400):
    return " ".join(f"w{r.randrange(size)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    r = random.Random(4)
    base = [words(r, r.randrange(1, 150)) for _ in range(40)]
    copies = [t.upper() for t in base[:5]] + [base[7]] * 6
    near = [t + " tail" for t in base if t.count(" ") > 60][:8]
    return [None, "", " ", "...", "é" * 40, "a" * 30_000, *base, *copies, *near, base[9] + " " + base[10]]


def test_exact_groups(spark, texts):
    last, size = {}, {}
    def lower(t):
        return re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    for i, t in enumerate(texts):
        last[lower(t)] = i
        size[lower(t)] = size.get(lower(t), 0) + 1
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.exact_groups(frame(spark, texts)).collect()}
    assert got == {i: (last[lower(t)], size[lower(t)]) for i, t in enumerate(texts)}
    kept = exact_dedup.drop_copies(frame(spark, texts).union(frame(spark, texts)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(last.values())


def test_repeated_texts_under_one_id_all_stay(spark):
    rows = [(i, t, "x", "y") for i in (7, None) for t in (f"first {i}", f"second {i}", f"first {i}", f"second {i}")]
    kept = exact_dedup.drop_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, kept)) == sorted(map(str, {r: 0 for r in spark.createDataFrame(rows, SCHEMA).collect()}))


def test_near_groups(spark, texts):
    def shingles(t):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
        return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()

    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    got = {r.doc_id: r.group_id for r in near_dedup.near_groups(frame(spark, texts)).collect()}
    assert got == dict(enumerate(root))


def test_variants_of_a_text_with_the_largest_id(spark):
    r = random.Random(8)
    original = [f"o{k}" for k in range(200)]
    variants = []
    for i in range(600):
        changed = {k + r.randrange(30): f"v{i}" for k in (10, 60, 110, 160)}
        variants.append(" ".join(changed.get(k, w) for k, w in enumerate(original)))
    got = near_dedup.near_groups(frame(spark, [*variants, " ".join(original)])).collect()
    assert {(x.group_id, x.group_size) for x in got} == {(0, 601)}


def test_pairs_by_rarest_shingles_are_complete(spark, texts, monkeypatch):
    monkeypatch.setattr(near_dedup, "band_pairs", lambda nodes: nodes.selectExpr("node", "node as other").limit(0))
    test_near_groups(spark, texts)


def test_long_documents_that_share_half_are_no_candidates(spark, monkeypatch):
    r = random.Random(5)
    parts = [words(r, 900, 10**6) for _ in range(12)]
    found, verified = [], near_dedup._verified
    monkeypatch.setattr(near_dedup, "_verified", lambda pairs, *rest: found.append(pairs.count()) or verified(pairs, *rest))
    docs = frame(spark, [f"{a} {b}" for a, b in zip(parts, parts[1:])])
    assert {x.group_size for x in near_dedup.near_groups(docs).collect()} == {1}
    assert found == [0, 0]


def test_texts_are_not_shuffled_to_drop_near_copies(spark, texts, tmp_path):
    frame(spark, texts).write.parquet(f"{tmp_path}/docs")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = near_dedup.drop_near_copies(spark.read.parquet(f"{tmp_path}/docs"))
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_processes_keep_vocabularies_for_one_stage_only(monkeypatch):
    stage = 1
    monkeypatch.setattr(text_arrays, "_stage", lambda: stage)
    monkeypatch.setattr(text_arrays, "_of_stage", {})
    first = text_arrays.once_in_stage(list, "ab")
    text_arrays._forget_other_stages()
    assert text_arrays.once_in_stage(list, "ab") is first
    stage = 2
    text_arrays._forget_other_stages()
    assert not text_arrays._of_stage


def test_near_copies_under_a_repeated_id(spark):
    r = random.Random(9)
    a, b = words(r, 100), words(r, 100)
    rows = [(3, a), (5, a + " tail"), (5, b), (8, b), (9, b + " tail")]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)
    assert sorted((x.doc_id, x.group_id, x.group_size) for x in near_dedup.near_groups(docs).collect()) == [(3, 3, 2), (5, 3, 2), (5, 5, 3), (8, 5, 3), (9, 5, 3)]
    assert sorted((x.doc_id, x.text) for x in near_dedup.drop_near_copies(docs).collect()) == [(3, a), (5, b)]


@pytest.mark.parametrize("crowd", [1, repeat_removal.CROWD])  # strings by their own hashes, or by suffix sorting
def test_repeated_passages(spark, texts, crowd):
    r = random.Random(6)
    passage = words(r, 30)
    texts = [*texts, *(f"{words(r, 9)} {passage} {words(r, 9)}" for _ in range(60))]
    seen, expected = {}, {}
    for i, t in enumerate(texts):
        raw = (t or "").encode()
        kept = np.ones(len(raw), bool)
        for k in range(len(raw) - 49):
            if seen.setdefault(raw[k : k + 50], i) < i:
                kept[k : k + 50] = False
        expected[i] = np.frombuffer(raw, np.uint8)[kept].tobytes()
    assert {r.doc_id: bytes(r.kept) for r in repeat_removal.remove_repeats(frame(spark, texts), crowd).collect()} == expected


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])  # one automaton for each item, or for all
def test_benchmark_leaks(spark, texts, block_bytes):
    items = {"a": texts[12], "b": "w1 w2", "c": None, "d": words(random.Random(4), 30), "e": texts[12]}
    docs = [*texts, f"x {texts[12]} y", "W1, w2!", " ".join(items["d"].split()[3:14])]
    table = spark.createDataFrame(list(items.items()), "item_id string, text string")

    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    expected = {}
    for i, doc in enumerate(map(split, docs)):
        hit, names = set(), set()
        for name, item in ((k, split(t)) for k, t in items.items()):
            size = min(10, len(item))
            windows = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if item else set()
            for k in range(len(doc) - size + 1):
                if tuple(doc[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    names.add(name)
        expected[i] = (len(doc), len(hit), sorted(names))
    found = decontamination.find_leaks(frame(spark, docs), table, block_bytes=block_bytes)
    rows = found.select("doc_id", "n_words", decontamination.leaked_words().alias("n"), "leak_items").collect()
    assert {r.doc_id: (r.n_words, r.n, sorted(r.leak_items)) for r in rows} == expected
    cut = {r.doc_id: r.text for r in decontamination.without_leaks(frame(spark, docs), table).collect()}
    assert cut[len(texts)] == "x  y" and len(texts) + 1 not in cut and cut[5] == texts[5]


def test_byte_tokens_equal_the_library_and_decode_back(spark, texts):
    library = Tokenizer.from_file(VOCABULARY)
    docs = [*texts, "a <|endoftext|>b", "don't  stop\n\n \t日本語 🙂 x"]
    encoded = bpe.encode_texts(frame(spark, docs), VOCABULARY)
    back = bpe.decode_texts(encoded, VOCABULARY).collect()
    for row in back:
        text = docs[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row.text == text


def test_secrets_equal_regular_expressions():
    r, scanner = random.Random(3), secret_scan.SecretScanner()
    parts = ["token", "Secret", "api_key", "=", ":", " ", '"', "AKIA", "0123456789abcdef", "ABCDEFGH12", "xyz", "==", "passwd", "\n"]
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for _ in range(3000):
        text = "".join(r.choice(parts) for _ in range(r.randrange(30)))
        expected = [(m.start(), m.end(), 0) for m in assign.finditer(text) if len(m[1]) >= 12]
        expected += [(m.start(), m.end(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        expected += [(m.start(), m.end(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert [x for x in scanner.scan(text.encode()) if x[2] < 3] == sorted(expected, key=lambda x: (x[0], x[2]))


def test_token_files_round_trip(spark, texts, tmp_path):
    path, vocabulary = str(tmp_path / "ids"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(frame(spark, texts), path, vocabulary, end_id=2)
    library, start = Tokenizer.from_file(vocabulary), 0
    for i, row in enumerate(token_files.read_token_files(spark, path).orderBy("start").collect()):
        ids = [*library.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (i, start, ids)
        start += len(ids)


def test_words_encoded_once_equal_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        spec = file.read()
    ours, library, r = token_files.WordTokenizer(spec), Tokenizer.from_str(spec), random.Random(2)
    parts = [
        "a", "W", "w", "\u030a", "é", "É", "Σ", "İ", " ", "\n", "\x85", "\xa0", "'s", "'T", "don't", ",", "!!", "—", "$", "1", "٣",
        "<|endoftext|>", "<|EndOfText|>", ">", "ß", "÷", "日本", "🙂", "hello", "World", "\\", "_", "|",
    ]
    texts = ["".join(r.choices(parts, k=r.randrange(12))) for _ in range(5000)]
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, "<u4").tolist() for x in ours.encode(texts)] == expected


def test_lower_case_words_are_not_normalised():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = token_files.WordTokenizer(file.read())
    library, normalised = tokenizer.library, []

    class Recorded:
        def encode_batch_fast(self, texts, **options):
            normalised.extend(texts)
            return library.encode_batch_fast(texts, **options)

    tokenizer.library = Recorded()
    text = "Some words, été (twice): don't!\nÉtat"
    assert np.frombuffer(tokenizer.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert normalised == ["État"]


def test_remembered_ids_take_little_memory():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = bpe.ByteBpe(file.read())
    encoder.encode(["warm up"])
    texts = [" ".join(f"{i:x}z" for i in range(k, k + 5000)) for k in range(0, 50_000, 5000)]
    tracemalloc.start()
    try:
        arrow = pa.total_allocated_bytes()
        for text in texts:
            encoder.encode([text])
        taken = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    finally:
        tracemalloc.stop()
    assert taken < 80 * 50_000


def test_damaged_blocks_are_noticed():
    ids = np.arange(5000) % 700
    for rare in (0, 1, id_coder.MOST_IDS - 1):  # ids that cost the most bits, among very frequent ones
        some = np.where(np.arange(5000) % 977 == 5, rare, 3)
        assert (id_coder.decode_section(*id_coder.encode_section(some), 5000) == some).all()
    assert not len(id_coder.decode_section(*id_coder.encode_section(ids[:0]), 0))
    frequencies, packed = id_coder.encode_section(ids)
    assert (id_coder.decode_section(frequencies, packed, 5000) == ids).all()
    packed[1] = packed[1][:20] + bytes([packed[1][20] ^ 1]) + packed[1][21:]
    with pytest.raises(ValueError, match="block 1"):
        id_coder.decode_section(frequencies, packed, 5000)


def test_language_on_held_out_texts(spark):
    r = random.Random(1)
    sound = {"aa": "ka lo mi tu ne", "bb": "sch ung ein ich der"}
    rows = [(i, " ".join(r.choices(sound[k].split(), k=12)), k) for i in range(300) for k in sound]
    model = language_id.train(spark.createDataFrame([*rows[:400], (1, None, "aa"), (2, "x", None)], "doc_id long, text string, lang string"))
    held = spark.createDataFrame([*rows[400:], (-1, None, "und"), (-2, "12 !", "und")], "doc_id long, text string, lang string")
    got = language_id.identify(held, model).collect()
    assert np.mean([x.lang == x.lang_pred for x in got]) >= 0.99 and all(0 <= x.score <= 1 for x in got)


def test_rare_language_is_learned(spark):
    r = random.Random(2)
    sound = {"aa": "ka lo mi tu ne", "bb": "sch ung ein ich der", "cc": "qua zyx vow jup"}
    rows = [(i, " ".join(r.choices(sound[k].split(), k=12)), k) for i in range(3000) for k in sound if k != "cc" or i < 30]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs, sample_rows=60)
    assert {x.lang_pred for x in language_id.identify(docs.where("lang = 'cc'"), model).collect()} == {"cc"}


def test_page_text_on_held_out_pages(spark):
    model = html_text.train_field(page_samples.labelled_pages(300), epochs=3)
    page = '<nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1><p>One\n two.<p>Three.</article><footer>&copy; x</footer>'
    rows = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    assert {r.page_id: r.text for r in html_text.extract_text(rows, model).collect()} == {1: "A & B\nOne two.\nThree.", 2: "", 3: ""}
    tests = page_samples.labelled_pages(100, seed=5)
    right = [set(model.main_blocks(p := list(html_text.blocks(h)))) == {b.text for b in p if b.text in k} for h, k in tests]
    assert np.mean(right) >= 0.8


def test_shards_are_even_and_move_little():
    names = sharding.shard_names(20)
    full, fewer = sharding.fill_table(names, 2003), sharding.fill_table(names[:-1], 2003)
    assert max(np.bincount(full)) - min(np.bincount(full)) <= 1
    assert np.mean([a != b for a, b in zip(full, fewer) if a != 19]) < 0.15


def test_empty_tables(spark):
    none = frame(spark, []).limit(0)
    items = spark.createDataFrame([], "item_id string, text string")
    for result in (
        exact_dedup.exact_groups(none), near_dedup.near_groups(none), repeat_removal.remove_repeats(none),
        decontamination.find_leaks(none, items), secret_scan.find_secrets(none), bpe.encode_texts(none, VOCABULARY),
        sharding.assign_shards(none, "doc_id", ["one"]),
    ):
        assert result.count() == 0
