"""The text operators against plain Python on small rows made up for each test."""

import base64
import gzip
import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridstat.llm import (decontamination, jaccard_join, language_id, packing, secret_scan,
                          site_quality, substring_dedup, token_counts, tokens, toxicity)

WORDS = [f"w{i}" for i in range(4000)]
DOCS = "doc_id long, text string, lang string, source string, key int, hits int"


def frame(spark, texts):
    """Documents with clashing extra columns, spread over some partitions."""
    rows = [(i, t, "en", "s", 1, 2) for i, t in texts]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def some_texts():
    rng = np.random.default_rng(5)
    base = [" ".join(rng.choice(WORDS, 300)) for _ in range(6)]
    passage = " ".join(rng.choice(WORDS, 60))
    texts = [(0, None), (1, ""), (2, " \t\n"), (3, "one two"), (4, "ONE\x0btwo"), (5, "é à ü x")]
    for i, t in enumerate(base):
        near = t.split(" ")
        near[150] = "changed"
        far = t.split(" ")
        far[::6] = ["x"] * len(far[::6])
        texts += [(20 - i, t), (40 + i, t), (60 + i, " ".join(near)), (80 + i, " ".join(far)),
                  (100 + i, f"{WORDS[i]} {passage}  {WORDS[i + 9]}")]
    return texts


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def components(nodes, links):
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return name


def test_repeated_passages_match_brute_force(spark):
    texts, first, expected = some_texts(), {}, {}
    for i, text in sorted(texts):
        own, gone = words(text), set()
        for a in range(len(own) - 49):
            if first.setdefault(tuple(own[a: a + 50]), i) < i:
                gone.update(range(a, a + 50))
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        expected[i] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    rows = substring_dedup.remove_repeated_passages(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == expected
    assert len(rows) == len(texts) and sum(n for _, n, _ in expected.values()) > 0


def test_document_links_match_brute_force(spark):
    texts, sets = some_texts(), {}
    for i, text in texts:
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(own[a: a + 5]) for a in range(max(len(own) - 4, 1))} if own else set()
    links = [(a, b) for a in sets for b in sets if a < b
             and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    rows = jaccard_join.link_documents(frame(spark, texts)).collect()
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in sets.items()}
    assert {r.doc_id: r.component_id for r in rows} == components(sets, links)


def test_large_blocks_are_cut_and_every_pair_meets(spark):
    rows = [(key, i, i, 100) for key in (1, 2) for i in range(60)]
    members = spark.createDataFrame(rows, "key long, set_id long, component long, n long")
    points = jaccard_join.group_counts(np.arange(100, dtype=np.uint64))
    sets = spark.createDataFrame([(i, 100, bytearray(points)) for i in range(60)],
                                 "set_id long, n long, groups binary")
    tiles = jaccard_join._tiles(members, sets, shingles=1000).cache()
    assert max(len(r.members) for r in tiles.collect()) < 40
    pairs = {(r.a, r.b) for r in jaccard_join._tree_pairs(tiles).collect()}
    assert pairs == {(a, b) for a in range(60) for b in range(a + 1, 60)}


def test_tree_keeps_exactly_the_pairs_that_bounds_allow():
    rng = np.random.default_rng(3)
    sets = [rng.integers(0, 1 << 63, rng.integers(1, 90), dtype=np.uint64) for _ in range(500)]
    sets += [np.append(s[1:], s[:1] + np.uint64(1)) for s in sets[:300]]
    sizes = np.array([len(s) for s in sets])
    counts = [jaccard_join.group_counts(s) for s in sets]
    tree = jaccard_join.RTree(sizes, counts)
    assert len(tree.levels) > 2
    found = [(min(a, b), max(a, b)) for i, j in tree.close_pairs(
        np.arange(800), np.zeros(800)) for a, b in zip(i.tolist(), j.tolist())]
    i, j = np.triu_indices(800, 1)
    bound = jaccard_join.set_bounds([counts[x] for x in i], [counts[x] for x in j])
    fits = (75 * np.maximum(sizes[i], sizes[j]) <= 100 * np.minimum(sizes[i], sizes[j])) & (
        175 * bound >= 75 * (sizes[i] + sizes[j]))
    assert sorted(found) == list(zip(i[fits].tolist(), j[fits].tolist()))


def test_page_templates_link_only_near_copies(spark):
    # Made-up pages: 75 of 96 runs of words are the same on all, one page has a near copy.
    rng = np.random.default_rng(5)
    template = " ".join(rng.choice(WORDS, 79))
    pages = [f"{template} {' '.join(rng.choice(WORDS, 21))}" for _ in range(300)]
    pages.append(pages[7].rsplit(" ", 3)[0] + " x y z")
    docs = frame(spark, list(enumerate(pages)))
    rows = {r.doc_id: r.component_id for r in jaccard_join.link_documents(docs).collect()}
    assert rows == {i: 7 if i == 300 else i for i in range(301)}


@pytest.mark.parametrize("text", [
    "a" + " " * 3_000_000 + "b", "a" + " " * 3_000_000, "\n \t" * 500_000 + "\nx", " " * 20_000 + "!",
    "a" + "\u3000" * 20_000 + " 1" + " " * 9_999 + "b", "x" + " " * 20_000 + "<|endoftext|> y"])
def test_long_white_space_gives_the_same_ids(text):
    plain = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    for special in (True, False):
        plain.encode_special_tokens = not special
        assert tokens.encode(text, special=special).tolist() == plain.encode(
            text, add_special_tokens=False).ids


def test_packed_ids_come_back_and_padding_is_nil(spark):
    texts = [*some_texts(), (900, "a <|endoftext|> b"), (901, "word " * 3000)]
    rows = packing.pack_documents(frame(spark, texts)).collect()
    plain = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, text in texts:
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at: at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024 and at & (at - 1) == 0


def test_token_counts_span_blocks_and_open_ends(spark):
    texts = some_texts()
    rows = token_counts.token_counts(frame(spark, texts)).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(tokens.encode(t)) for i, t in texts}
    end = tokens.END_OF_TEXT_ID
    flat = np.array([1, 2, end, end, 3, 4, 5, 6, 7, end, 8, 9], "<u2")
    blocks = [("f", i, flat[3 * i: 3 * i + 3].tobytes()) for i in range(4)]
    frame_ = spark.createDataFrame(blocks, "stream string, block long, ids binary")
    rows = token_counts.count_document_tokens(frame_).orderBy("document").collect()
    assert [(r.document, r.start, r.n_tokens) for r in rows] == [
        (0, 0, 2), (1, 3, 0), (2, 4, 5), (3, 10, 2)]


def test_token_files_are_read_in_ranges(spark, tmp_path):
    end, rng = tokens.END_OF_TEXT_ID, np.random.default_rng(4)
    expected = {}
    for name, sizes in (("a b.bin", rng.integers(0, 400, 50)), ("c%20.bin", [7]), ("empty", [])):
        (tmp_path / name).write_bytes(b"".join(
            np.append(np.ones(n, "<u2"), np.array(end, "<u2")).tobytes() for n in sizes))
        expected[name] = list(sizes)
    with open(tmp_path / "c%20.bin", "ab") as f:
        f.write(b"x")
    blocks = token_counts.read_token_files(spark, str(tmp_path), block_tokens=100)
    assert blocks.count() > 50
    found = {name: [] for name in expected}
    for r in token_counts.count_document_tokens(blocks).orderBy("stream", "document").collect():
        found[r.stream.rsplit("/", 1)[1]].append(r.n_tokens)
    assert found == expected


def test_secrets_open_and_encoded(spark):
    # All credentials here are made up for this test.
    secret = "password = hunter2secret"
    key = "AKIA" + "Q7" * 8
    packed = base64.b64encode(gzip.compress(secret.encode())).decode()
    twice = base64.b64encode(secret.replace("=", "%3D").encode()).decode()
    texts = [(1, f"é {secret} and {key}."), (2, "token=abc token: abcdef"), (3, f"see {packed} ."),
             (4, f"see {twice} ."), (5, "token%3Dabcdefgh"), (6, None), (7, "plain words"),
             (8, "x" * 50_000), (9, "\\u0074oken=abcdefgh")]
    found = {r.doc_id: r for r in secret_scan.scan_documents(frame(spark, texts)).collect()}
    assert found[1].spans == f"assign:2:{2 + len(secret)},access:31:51"
    assert (found[1].n_assign, found[1].n_access, found[1].n_hex) == (1, 1, 0)
    assert found[1].base_sha256 == hashlib.sha256(found[1].spans.encode()).hexdigest()
    assert found[2].spans == "assign:10:23"
    assert found[3].spans == f"assign:4:{4 + len(packed)}" and found[3].n_assign == 0
    assert found[4].spans.startswith("assign:4:") and found[4].n_assign == 0
    assert found[5].spans == "assign:0:16" and found[9].spans == "assign:0:19"
    assert [found[i].spans for i in (6, 7, 8)] == ["", "", ""]
    clean = frame(spark, texts).select("doc_id", secret_scan.redacted(F.col("text")).alias("t"))
    clean = dict(map(tuple, clean.collect()))
    assert clean[1] == "é [secret] and [secret]." and clean[7] == "plain words" and clean[6] is None


def test_open_secrets_match_a_search_from_every_place():
    # Texts made up of parts of credentials in any order.
    rng = np.random.default_rng(4)
    parts = ["password", "TOKEN", "api_key", "apikey", "secret", "=", ":", " ", "\"", "'", "é", "abc", "12345",
             "AKIA", "QWERTYUI01234567", "deadbeef01", "0123456789abcdef", "\n", "-", "ſecret"]
    kinds = [(r"""(?a:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
              re.IGNORECASE | re.ASCII, lambda m: len(m[2]) >= 6),
             (r"AKIA[A-Z0-9]+", 0, lambda m: len(m[0]) >= 20), (r"[0-9a-f]+", 0, lambda m: len(m[0]) >= 24)]
    found = 0
    for _ in range(1500):
        text, expected = "".join(rng.choice(parts, 14)), []
        for kind, (pattern, flags, long_enough) in enumerate(kinds):
            at, pattern = 0, re.compile(pattern, flags)
            while at < len(text):
                m = pattern.match(text, at)
                if m and long_enough(m):
                    expected.append((at, kind, m.end()))
                at = m.end() if m else at + 1
        assert secret_scan.plain_spans(text) == sorted(expected)
        found += len(expected)
    assert found > 500


def test_secrets_are_found_under_any_chain_of_encodings():
    # The credential is made up for this test.
    rng = np.random.default_rng(6)
    steps = [lambda b: base64.b64encode(b), lambda b: b"".join(b"%%%02X" % c for c in b),
             lambda b: b"".join(b"\\x%02x" % c for c in b), lambda b: base64.encodebytes(b).strip(),
             lambda b: base64.b64encode(gzip.compress(b)), lambda b: base64.b64encode(zlib.compress(gzip.compress(b)))]
    for _ in range(60):
        data = b"say password=hunter2secret now"
        for step in rng.choice(len(steps), rng.integers(1, 4)):
            data = steps[step](data)
        spans = secret_scan.all_spans(f"é {data.decode()} é")
        assert any(kind == 0 and 2 <= a < b <= len(data) + 2 for a, kind, b in spans)


def test_compressed_data_goes_on_over_the_pieces_it_is_read_in():
    # The credential is made up; it lies behind data that doesn't get smaller.
    secret = b" password=hunter2secret "
    noise = np.random.default_rng(1).bytes(6 << 20)
    data = gzip.compress(gzip.compress(noise + secret * 9, 6))
    text = "see " + base64.b64encode(data).decode()
    assert (4, 0, len(text)) in secret_scan.all_spans(text)


def test_every_copy_of_an_encoded_secret_is_found():
    # The credential is made up for this test.
    packed = base64.b64encode(b"password=hunter2secret.").decode().rstrip("=")
    n = len(packed)
    assert secret_scan.all_spans(f"{packed} and {packed}") == [(0, 0, n), (n + 5, 0, 2 * n + 5)]


def test_short_encoded_secrets_reach_the_decoder(spark):
    # Credentials made up for this test.
    secrets = ["password=hunter2", "token=abcdef", "secret: 1234567"]
    texts = [base64.b64encode(s.encode()).decode() for s in secrets]
    texts += ["AKIA" + "Q7" * 8, "0123456789abcdef" * 2, "\\x74oken=abcdef", "t%6Fken=abcdef"]
    rows = secret_scan.scan_documents(frame(spark, list(enumerate(texts)))).collect()
    assert all(secret_scan.all_spans(t) for t in texts)
    assert {r.doc_id for r in rows if r.spans} == set(range(len(texts)))


def test_secrets_are_decoded_to_the_last_layer():
    # The credential is made up for this test.
    secret = b"password=hunter2secret"
    noise = np.random.default_rng(1).bytes(300).hex().upper().encode()
    far = b" " * (9 << 20) + secret
    for data in (gzip.compress(gzip.compress(secret)), b"\xef\xbb\xbf\xc2\xa0" + secret,
                 gzip.compress(far), gzip.compress(noise + b" " + secret), b"." * 50 + secret):
        text = "see\n" + base64.encodebytes(data).decode()
        assert any(kind == 0 for _, kind, _ in secret_scan.all_spans(text))
    wrapped = base64.encodebytes(b"." * 50 + secret).decode().strip()
    assert (66, 0, len(wrapped)) in secret_scan.all_spans(wrapped)


def test_language_models_tell_languages_apart(spark):
    rng = np.random.default_rng(1)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "er"]}
    rows = [(i, " ".join("".join(rng.choice(syllables[lang], 3)) for _ in range(40)), lang)
            for i, lang in enumerate(["aa", "bb"] * 30)]
    rows += [(100, None, "aa"), (101, "12 ...", "bb"), (102, "漢字" * 50, None), (103, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    out = {r.doc_id: r for r in language_id.identify_languages(
        docs, F.col("doc_id") % 3 != 0).collect()}
    assert all(out[i].lang_pred == lang and 0 <= out[i].score <= 1 and not out[i].rejected
               for i, _, lang in rows[:60])
    assert all(out[i].lang_pred == "und" and out[i].rejected for i in (100, 101, 103))
    assert out[102].rejected and out[102].lang_pred in ("aa", "bb")
    empty = language_id.identify_languages(docs.limit(0), F.lit(True))
    assert empty.count() == 0


def test_short_benchmark_items_found_as_whole_words(spark):
    # Made-up items next to one that is long enough for edits.
    items = [(1, "Who was it?"), (2, "capital of France"), (3, "?!"), (4, "é"), (5, "CAPITAL, of france!"),
             (6, "a long item that is well over the least length")]
    texts = [(1, "What is the capital  of France"), (2, "capital of Frances"), (3, "so who was it"),
             (4, "who was item"), (5, "été ?!"), (6, "(é)"), (7, None), (8, "")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    for used in (benchmark, benchmark.filter("item_id < 6")):
        rows = decontamination.contaminated_passages(frame(spark, texts), used).collect()
        assert {(r.doc_id, r.item_id, r.start, r.end, r.edits) for r in rows} == {
            (1, 2, 12, 30, 0), (1, 5, 12, 30, 0), (3, 1, 3, 13, 0), (6, 4, 1, 2, 0)}


def test_benchmark_search_matches_brute_force(spark):
    # Made-up texts with planted items, some edited within the budget and some beyond it.
    rng = np.random.default_rng(11)
    items = [" ".join(rng.choice(WORDS, 12)) for _ in range(8)]
    texts = []
    for i in range(60):
        item = list(items[i % 8])
        for at in rng.choice(len(item), i % 10, replace=False):
            item[at] = "z"
        texts.append((i, " ".join([*rng.choice(WORDS, 20), "".join(item), *rng.choice(WORDS, 20)])))

    def least_edits(item, text):
        cost = [0] * (len(text) + 1)
        for n, a in enumerate(item, 1):
            new = [n]
            for j, b in enumerate(text):
                new.append(min(cost[j] + (a != b), cost[j + 1] + 1, new[j] + 1))
            cost = new
        return min(cost)

    expected = {(i, k, n) for i, text in texts for k, item in enumerate(items)
                if (n := least_edits(item, text)) <= len(item) * 8 // 100}
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    rows = decontamination.contaminated_passages(frame(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in rows} == expected and len(expected) > 20
    empty = frame(spark, texts).limit(0)
    assert decontamination.contaminated_passages(empty, benchmark).count() == 0


def test_benchmark_items_found_with_few_edits(spark):
    item = "The quick brown fox jumps over the lazy dog while seven wizards quietly brew strong tea"
    edited = item.replace("quietly", "quiatly")
    texts = [(1, f"é,, {item}. More"), (2, f"before {edited} after"), (3, item[:40]), (4, None),
             (5, item.upper().replace(" ", "\n ")), (6, "other words " * 500)]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id int, text string")
    rows = decontamination.contaminated_passages(frame(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in rows} == {(1, 7, 0), (2, 7, 1), (5, 7, 0)}
    row = next(r for r in rows if r.doc_id == 1)
    assert texts[0][1][row.start: row.end] == item
    flagged = frame(spark, texts).filter(decontamination.is_contaminated(F.col("text"), benchmark))
    assert {r.doc_id for r in flagged.collect()} == {1, 2, 5}


@pytest.mark.parametrize("size", [38, 100, 233])
def test_benchmark_items_found_with_every_allowed_edit(size):
    # Made-up items; the edits are spread evenly, which leaves the fewest q-grams whole.
    letters = np.random.default_rng(size).choice(list("abcdefghijklmnop"), size)
    edits = size * 8 // 100
    edited = letters.copy()
    edited[np.arange(1, edits + 1) * size // (edits + 1)] = "z"
    index = decontamination.index_items([7], ["".join(letters)])
    found = decontamination.find_items(index, pa.array([f"some {''.join(edited)} more"]))
    assert [(row, item, n) for row, item, _, _, n in found] == [(0, 7, edits)]


@pytest.fixture(scope="module")
def judged(spark):
    """Texts made up so that two invented words mark toxic ones and signs mark bad ones."""
    rng = np.random.default_rng(2)
    rows, labels = [(900, None, "en", "a"), (901, "", None, None)], [(900, None, None)]
    for i in range(400):
        own = list(rng.choice(WORDS[:300], 30))
        toxic, bad = i % 4 == 0, i % 5 == 0
        own[7:7 + toxic] = ["grolbix" if i % 8 else "Gr0lb1x"] * toxic
        rows.append((i, " ".join(w + "###" * bad for w in own), "en", f"site{i % 7}"))
        labels.append((i, int(toxic), int(not bad)))
    return (spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"),
            spark.createDataFrame(labels, "doc_id long, toxic int, quality int"))


def test_toxicity_on_held_out_texts(judged):
    docs, labels = judged
    rows = toxicity.toxicity_scores(docs, labels, F.col("doc_id") % 3 != 1).collect()
    assert len(rows) == 402
    held = [r for r in rows if r.held_out and r.doc_id < 400]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) >= 0.97 * len(held)
    none = toxicity.toxicity_scores(docs, labels.limit(0), F.lit(True)).collect()
    assert {r.score for r in none} == {0.0}


def test_words_that_are_only_half_typical_mark_texts_full_of_them(spark):
    # Made-up texts: one word stands once in many clean ones, again and again in toxic ones.
    rng = np.random.default_rng(9)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 6 == 0
        own = [*rng.choice(WORDS[:300], 40), *["grolbix"] * (6 if toxic else i % 5 == 0)]
        rows.append((i, " ".join(rng.permutation(own)), "x", 1))
        labels += [(i, int(toxic), "x")] * (1 + i % 2)
    docs = spark.createDataFrame([*rows, *rows[:50]], "doc_id long, text string, toxic string, score int")
    scored = toxicity.toxicity_scores(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int, score string"),
        F.col("doc_id") % 3 != 1).filter("held_out").collect()
    found = [r.doc_id % 6 == 0 for r in scored if r.predicted]
    assert all(found) and len(found) >= 0.9 * sum(r.doc_id % 6 == 0 for r in scored)


def test_few_labelled_rows_of_both_kinds_are_enough(judged):
    docs, labels = judged
    kept = toxicity._labelled(docs, labels, 60).collect()
    assert sorted({(r.toxic, r.weight) for r in kept}) == [(0, 10.0), (1, 100 / 30)]
    assert len(kept) <= 60
    rows = toxicity.toxicity_scores(docs, labels, F.col("doc_id") % 3 != 1, training_rows=80).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 400]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) >= 0.97 * len(held)
    assert toxicity.toxicity_scores(docs.limit(0), labels, F.lit(True)).count() == 0


def test_lexicon_learns_from_every_distinct_text(spark):
    # Different texts that share all their words.
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.permutation(WORDS[:40])) for _ in range(50)]
    texts += [texts[0], texts[0].upper().replace(" ", "  ")]
    docs = frame(spark, list(enumerate(texts)))
    labels = docs.select("doc_id", F.lit(0).alias("toxic"))
    kept = toxicity._labelled(docs, labels).collect()
    assert sorted(r.doc_id for r in kept) == list(range(50))


def test_exception_phrases_excuse_a_word():
    matcher = toxicity.Matcher({"trash": 3.0, "idio*": 4.0}, ["trash can"])
    weight = matcher.measures(pa.array(["the trash can", "you trash!", "an ïd1ot", "", None]))[:, 0]
    assert list(weight > 0) == [False, True, True, False, False]


def test_quality_of_held_out_texts_with_clashing_columns(judged):
    docs, labels = judged
    docs = docs.withColumn("quality", F.lit("x")).withColumn("score", F.lit(1)).withColumn("n", F.lit("y"))
    rows = site_quality.quality_scores(
        docs, labels.filter("doc_id % 3 != 1"), F.col("source"), F.col("lang")).collect()
    held = [r for r in rows if r.doc_id < 400 and r.doc_id % 3 == 1]
    assert sum(r.keep == (r.doc_id % 5 != 0) for r in held) >= 0.97 * len(held)


def test_quality_scores_every_document(judged):
    docs, labels = judged
    rows = site_quality.quality_scores(docs, labels, F.col("source"), F.col("lang")).collect()
    assert len(rows) == 402 and all(0 <= r.score <= 1 for r in rows)
    known = [r for r in rows if r.doc_id < 400]
    assert sum(r.keep == (r.doc_id % 5 != 0) for r in known) >= 0.97 * len(known)
    assert site_quality.quality_scores(
        docs.limit(0), labels, F.col("source"), F.col("lang")).count() == 0


@pytest.mark.parametrize("operator", [
    secret_scan.scan_documents, packing.pack_documents, token_counts.token_counts,
    substring_dedup.remove_repeated_passages, jaccard_join.link_documents])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(frame(spark, [(1, "a")]).limit(0)).count() == 0


def test_missing_ids_keep_their_rows(spark):
    text = " ".join(WORDS[:80])
    docs = frame(spark, [(None, text), (None, None), (4, text), (4, text), (2, text)])
    cut = substring_dedup.remove_repeated_passages(docs).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in cut) == [
        (0, 0), (0, 0), (2, 0), (4, 80), (4, 80)]
    linked = jaccard_join.link_documents(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in linked) == [
        (0, 0), (0, 2), (2, 2), (4, 2), (4, 2)]
