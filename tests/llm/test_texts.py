"""Text operators against plain Python versions over small made-up collections."""

import base64
import collections
import gzip
import hashlib
import importlib
import itertools
import math
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from eventlag.llm import near_duplicates as near
from eventlag.llm.components import connected_components
from eventlag.llm.decontamination import contaminated_passages, drop_contaminated
from eventlag.llm.near_duplicates import keep_one_of_each, linked_pairs, near_duplicates
from eventlag.llm.neighbours import nearest_neighbours
from eventlag.llm.packing import best_fit, dominated_sets, pack_documents
from eventlag.llm.passages import _sorted_groups
from eventlag.llm.quality import keep_good, quality_scores
from eventlag.llm.repeated_bytes import _repeated_windows, drop_repeated_bytes
from eventlag.llm.repeated_words import drop_repeated_words
from eventlag.llm.revisits import resolve_revisits
from eventlag.llm.secret_scan import KINDS, redact_secrets, scan, scan_secrets

# Columns beyond doc_id and text have names that results use too.
SCHEMA = "doc_id long, text string, score double, component_id string, n_chars long"


def _texts():
    """Made-up documents: copies, near copies, shared passages, repeated runs and odd rows."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randrange(1, 8))) for _ in range(400)]
    some = lambda n: draw.choices(vocabulary, k=n)
    base, passage = some(150), some(70)
    texts = [None, "", " \n\t", "one two", "one two", "ONE two"]
    for _ in range(12):
        words = list(base)
        for _ in range(draw.randrange(6)):
            words[draw.randrange(len(words))] = "edit"
        texts.append(" ".join(words))
    texts += [" ".join(some(30) + passage + some(draw.randrange(40))) for _ in range(6)]
    texts += [" ".join(some(90)) for _ in range(8)] + ["la " * 300, " ".join(some(4000)), "x" * 900, "\n".join(passage)]
    return texts


@pytest.fixture(scope="module")
def rows():
    made = [(i * 7 % 101, t, 0.5, "x", len(t or "")) for i, t in enumerate(_texts())]
    return [*made, made[8], (None, made[9][1], None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200) if i != 99], "a long, b long").repartition(5)
    labels = {r.node: r.label for r in connected_components(edges).collect()}
    assert labels == {i: 0 if i < 100 else 100 for i in range(201)}


def test_near_duplicates_equal_all_pairs(spark, documents, rows, nothing):
    sets = []
    for doc_id, text, *_ in rows:
        words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = collections.Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))
    assert collections.Counter(tuple(r)[:3] for r in near_duplicates(documents).collect()) == want
    kept = keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert kept.count() == len(set(group))
    assert near_duplicates(nothing).collect() == []


def test_links_connect_what_similar_pairs_do():
    draw = random.Random(10)
    for percent in (50, 75, 90, 100) * 30:
        bases = [draw.sample(range(60), draw.randrange(1, 30)) for _ in range(3)]
        sets = [{*draw.choice(bases), *draw.choices(range(80), k=draw.randrange(5))} for _ in range(draw.randrange(1, 90))]
        want, got = list(range(len(sets))), list(range(len(sets)))
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if 100 * len(a & b) >= percent * len(a | b):
                    want = [want[j] if g == want[i] else g for g in want]
        for i, j in linked_pairs([np.array(sorted(s), np.uint64) for s in sets], percent):
            assert got[i] != got[j]
            got = [got[j] if g == got[i] else g for g in got]
        assert len(set(zip(want, got))) == len(set(want)) == len(set(got))


def test_many_different_texts_of_one_template(spark):
    # Made-up messages that differ in a number, too short to be near copies of each other.
    words = [f"w{i}" for i in range(30)]
    rows = [(i, " ".join([*words[: i % 25 + 2], str(i), *words[i % 25 + 2 :]])) for i in range(20_000)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    # Two texts share 21 of 33 runs of five words at most, unless the number stands near an end.
    inner = found.where("doc_id % 25 between 3 and 20")
    assert found.count() == len(rows) and inner.where("not kept").isEmpty()


def test_texts_reach_the_workers_in_small_batches(spark, monkeypatch):
    plain = near._document_sets

    def watched(*options):
        def run(batches):
            for batch in batches:
                if batch.nbytes > 8_000_000:
                    raise ValueError(f"a batch of {batch.nbytes} bytes")
                yield from plain(*options)([batch])

        return run

    monkeypatch.setattr(near, "_document_sets", watched)
    docs = spark.range(0, 2000, 1, 1).selectExpr("id AS doc_id", "concat(id, repeat('x', 10000)) AS text")
    assert near.near_duplicates(docs).where("kept").count() == 2000


def test_repeated_bytes_equal_a_count_of_all_strings(documents, rows, nothing):
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = collections.Counter(t[i : i + 200] for _, t in texts for i in range(len(t) - 199))
    want = collections.Counter()
    for doc_id, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(t, gone) if not g)
        want[doc_id, len(t), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()] += 1
    assert collections.Counter(map(tuple, drop_repeated_bytes(documents).collect())) == want
    assert drop_repeated_bytes(nothing).collect() == []


def test_repeated_words_equal_a_table_of_all_windows(documents, rows, nothing):
    last = 2**63
    texts = [(r[0], _words(r[1])) for r in rows]
    least = {}
    for doc_id, w in texts:
        for i in range(len(w) - 49):
            key, known = tuple(w[i : i + 50]), last if doc_id is None else doc_id
            least[key] = min(known, least.get(key, last))
    want = collections.Counter()
    for doc_id, w in texts:
        gone = [False] * len(w)
        for i in range(len(w) - 49):
            if least[tuple(w[i : i + 50])] < (last if doc_id is None else doc_id):
                gone[i : i + 50] = [True] * 50
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        want[doc_id, len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest()] += 1
    assert collections.Counter(map(tuple, drop_repeated_words(documents).collect())) == want
    assert drop_repeated_words(nothing).collect() == []


@pytest.mark.parametrize("drop, sorter", [(drop_repeated_bytes, "repeated_bytes._repeated_windows"), (drop_repeated_words, "repeated_words._earlier_windows")])
def test_segments_of_a_common_anchor_do_not_meet(monkeypatch, documents, spark, drop, sorter):
    draw = random.Random(4)
    some = lambda n: " ".join(str(draw.randrange(10**6)) for _ in range(n))
    line = some(60)
    common = spark.createDataFrame([(1000 + i, f"{some(60)} {line} {some(60)}", 0.0, "", 0) for i in range(40)], SCHEMA)
    both = documents.unionByName(common)
    want = collections.Counter(map(tuple, drop(both).collect()))
    module, name = sorter.split(".")
    whole = getattr(importlib.import_module(f"eventlag.llm.{module}"), name)

    def small(window):
        compare = whole(window)

        def checked(rows):
            sizes = collections.Counter()
            for row in rows:
                sizes[row[0]] += len(row[-1])
            assert max(sizes.values()) <= 4000
            return compare(rows)

        return checked

    monkeypatch.setattr(f"eventlag.llm.{sorter}", small)
    monkeypatch.setattr("eventlag.llm.passages.SORT_BYTES", 1000)
    assert collections.Counter(map(tuple, drop(both).collect())) == want


def test_sorting_segments_takes_memory_for_a_few_of_them_only():
    content = np.random.default_rng(7).integers(97, 123, (10_000, 400), np.uint8)
    content[1::2, :200] = content[::2, 200:]  # each second one starts as the one before it ends
    names = ["anchor", "segment", "least_doc", "content"]
    at = np.arange(len(content))
    batch = pa.RecordBatch.from_arrays([pa.array(at // 2), pa.array(at), pa.array(at), pa.array([c.tobytes() for c in content])], names)
    tracemalloc.start()
    try:
        found = [r for b in _sorted_groups(_repeated_windows(200))(iter([batch])) for r in b.to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    want = [(i, 0 if i % 2 else 200) for i in range(len(content))]
    assert sorted((r["segment"], r["low"], r["high"]) for r in found) == [(i, x, x) for i, x in want]
    assert peak < 150 << 20


def test_passages_are_found_with_edits_and_clean_texts_left_alone(spark, documents, nothing):
    draw = random.Random(5)
    item = [f"word{draw.randrange(999)}" for _ in range(30)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    edited = item[:10] + ["changed"] + item[11:20] + item[21:]
    leaks = [(900, "before " + " ".join(item).upper() + "!"), (901, " ".join(["x", *edited, "y"]))]
    both = documents.unionByName(spark.createDataFrame([(i, t, 0.0, "", 0) for i, t in leaks], SCHEMA))
    found = contaminated_passages(both, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.n_edits) for r in found) == [(900, 1, 0), (901, 1, 2)]
    kept = drop_contaminated(both, benchmark)
    assert kept.count() == documents.count() and kept.columns == documents.columns
    assert contaminated_passages(nothing, benchmark).collect() == []
    assert contaminated_passages(documents, benchmark.limit(0)).collect() == []


def test_passages_are_found_wherever_the_edits_are(spark):
    draw = random.Random(6)
    items = {n: [f"word{draw.randrange(999)}" for _ in range(n)] for n in (5, 15, 32, 50)}
    texts, want = [], []
    for n, item in items.items():
        k = n // 5
        spread = [i * n // k for i in range(k)]
        for gone in (range(k), range(n - k, n), spread, *(draw.sample(range(n), k) for _ in range(10))):
            for edit in (lambda w: [], lambda w: ["changed"], lambda w: ["added", w]):
                edited = [w for i, word in enumerate(item) for w in (edit(word) if i in gone else [word])]
                want.append((len(texts), n))
                texts.append(" ".join(["before", *edited, "after"]))
    texts.append(" ".join(w for i, w in enumerate(items[50]) if i % 4))  # 13 of 50 words are gone
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = contaminated_passages(documents, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == want
    assert all(r.n_edits <= r.item_id // 5 for r in found)


def test_neighbours_reach_recall_and_skip_unusable_vectors(spark):
    draw = random.Random(7)
    vectors = [(i, [draw.gauss(0, 1) for _ in range(8)]) for i in range(300)]
    odd = [(400, None), (401, [0.0] * 8), (402, [1.0, None] + [0.0] * 6), (403, [float("nan")] * 8), (404, vectors[0][1])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    good = {r.vec_id: r.embedding for r in table.where("vec_id < 300 or vec_id = 404").collect()}
    found = collections.defaultdict(list)
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.score, r.vec_id))
    hits = 0
    for q, got in found.items():
        true = sorted((sum((a - b) ** 2 for a, b in zip(good[q], v)) ** 0.5, i) for i, v in good.items() if i != q)[:10]
        assert len(got) == 10 and got == sorted(got)
        hits += len({i for _, i in got} & {i for _, i in true})
    assert set(found) == {i for i in range(0, 300, 20)} and hits >= 0.9 * 10 * len(found)
    assert found[0][0][1] == 404
    few = table.where("vec_id < 4")
    assert nearest_neighbours(few, few, 10).count() == 12
    assert nearest_neighbours(table.limit(0), table, 10).count() == 0


def test_secrets_behind_encodings(spark, documents, rows, nothing):
    # Made-up credentials.
    plain = "password=Abcdefgh1234567"
    hidden = base64.b64encode(gzip.compress(plain.encode())).decode()
    texts = [plain, "é token : 'short' AKIA" + "B2" * 8, "x %70assword%3DAbcdefgh1234567 y", f"see {hidden} end", None]
    found = {r.doc_id: r for r in scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found[0].spans == "assign:0:24" and found[0].n_assign == 1
    assert found[0].base_sha256 == hashlib.sha256(b"assign:0:24").hexdigest()
    assert found[1].spans == "access:18:38" and found[1].n_assign == 0
    assert found[2].n_assign == 0 and found[2].spans == "assign:2:30"
    assert found[3].n_hidden == 1 and found[3].spans == f"assign:4:{4 + len(hidden)}"
    assert found[4].spans == ""
    masked = redact_secrets(spark.createDataFrame([(1, f"a {plain} b", 9)], "doc_id long, text string, n_chars long")).first()
    assert masked.text == "a [secret] b" and masked.n_chars == 12
    assert scan_secrets(documents).count() == len(rows) and scan_secrets(nothing).count() == 0


def test_secrets_in_any_character_set_and_over_lines():
    # Made-up credentials.
    plain = "password=Abcdefgh1234567"
    encoded = lambda data: base64.b64encode(data).decode()
    for data in (
        plain.encode("utf-16-le"), plain.encode("utf-16-be"), plain.encode("utf-16"), b"\xef\xbb\xbf" + plain.encode(),
        f"a\u00a0b \U0001f468\u200d\U0001f469 {plain}".encode(), f"\f{plain}\0".encode(), f"é {plain}".encode("latin-1"),
    ):
        base, spans, _ = scan(f"run {encoded(data)} now")
        assert not base and [KINDS[k] for _, k, _ in spans] == ["assign"]
    words = " ".join(random.Random(8).choices(["".join(x) for x in itertools.permutations("uvwxyz", 5)], k=3000))
    packed = encoded(gzip.compress(f"{words} {plain}".encode()))
    for size, before in ((76, ""), (64, "a_name_of_some_length.and_a_longer_name_behind_it\n"), (76, "data: ")):
        lines = "\n".join(packed[i : i + size] for i in range(0, len(packed), size))
        assert [KINDS[k] for _, k, _ in scan(f"{before}{lines}\nafter it")[1]] == ["assign"]
    assert scan(f"data: {packed[:50]}\n" + "\r\n".join(packed[i : i + 76] for i in range(50, len(packed), 76)))[1]


def test_secrets_in_and_beside_large_compressed_data(spark, monkeypatch):
    # Made-up credentials.
    plain = b"password=Abcdefgh1234567"
    encoded = lambda data: base64.b64encode(data).decode()
    filler = b"nothing to see, " * (70 << 16)  # 70 MB
    text = encoded(gzip.compress(filler + plain, 1))
    assert scan(f"see {text} end")[1:] == ([(4, 0, 4 + len(text))], [])
    inner = encoded(gzip.compress(os.urandom(3 << 20) + plain)).encode()
    text = encoded(gzip.compress(filler[:999] + inner + filler[:99]))
    assert scan(text)[1:] == ([(0, 0, len(text))], [])
    rows = [(1, f"a {encoded(gzip.compress(filler, 1))} b {encoded(plain)}")]
    masked = redact_secrets(spark.createDataFrame(rows, "doc_id long, text string")).first()
    assert masked.text.endswith(" b [secret]")
    monkeypatch.setattr("eventlag.llm.secret_scan.MAX_RUN", 1 << 20)
    large = encoded(gzip.compress(b"A" * (3 << 20)))
    assert scan(large)[1:] == ([], [(0, len(large))])


def test_packing_fills_sequences_without_gaps(documents, rows, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = Tokenizer.from_file(path)
    want = collections.Counter()
    for doc_id, text, *_ in rows:
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        for i in range(0, len(ids), 256):
            part = b"".join(x.to_bytes(4, "little") for x in ids[i : i + 256])
            want[doc_id, i // 256, i, len(part) // 4, zlib.crc32(part)] += 1
    placed = pack_documents(documents, path, 256).collect()
    assert collections.Counter(tuple(r)[:5] for r in placed) == want
    sequences = collections.defaultdict(list)
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for members in sequences.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= 256
    assert pack_documents(nothing, path).count() == 0


def test_odd_words_have_the_tokenizers_ids():
    from tokenizers import Tokenizer

    from eventlag.llm.token_ids import TokenIds

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ours, encoder = TokenIds(path), Tokenizer.from_file(path)
    for text in ("It's 'S 12ab!! İSTANBUL ΣΑΣ naïve", "a\x1cb\x85c d　e", "é <|endoftext|>x 你好😀", "ÀÉß×÷"):
        ids = encoder.encode(text, add_special_tokens=False).ids
        assert ours.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids)


def test_words_in_other_letter_case_are_tokenized_once():
    from tokenizers import Tokenizer

    from eventlag.llm.token_ids import TokenIds

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ours, encoder = TokenIds(path), Tokenizer.from_file(path)
    for text in ("Breadth BREADTH breadth", "A\x00B a\x7f, WE'RE 'S. 1,5!? ...", "X <|ENDOFTEXT|> <|endoftext|>", "Straße STRASSE \u212a ẞ ΑΣ."):
        ids = encoder.encode(text, add_special_tokens=False).ids
        assert ours.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids)
    ours.clear()
    ours.encode("Breadth BREADTH breadth")
    assert len(ours) == 1


def test_fixed_sets_lose_nothing():
    def fewest(sizes, room):
        if not sizes:
            return 0
        best = len(sizes)
        rest = sizes[1:]
        for mask in range(1 << len(rest)):
            if sizes[0] + sum(x for i, x in enumerate(rest) if mask >> i & 1) <= room:
                best = min(best, 1 + fewest([x for i, x in enumerate(rest) if not mask >> i & 1], room))
        return best

    draw = random.Random(9)
    for i in range(180):
        sizes = [draw.randrange(1 + i % 3, 13 - i % 4) for _ in range(7)]
        fixed, left = dominated_sets(collections.Counter(sizes), 12)
        remaining = [x for x, n in left.items() for _ in range(n)]
        assert all(sum(group) <= 12 for group, _ in fixed)
        assert sum(n for _, n in fixed) + fewest(remaining, 12) == fewest(sizes, 12)
        packed = fixed + best_fit(left, 12)
        assert collections.Counter(x for g, n in packed for x in g * n) == collections.Counter(sizes)
    # Nothing settles the 6 at first: 3 and 3 fill its sequence better than the 5 does. The 5 has no better partner than the 6.
    assert dominated_sets({6: 1, 5: 1, 3: 2}, 12) == ([((5, 6), 1), ((3, 3), 1)], {})


@pytest.mark.parametrize("scores, label", [(quality_scores, "quality")])
def test_scores_of_held_out_documents(spark, mid_dir, documents, rows, nothing, scores, label):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    found = scores(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r[label] for r in found) >= 0.9 * len(found)
    assert all(0 <= r.score <= 1 for r in found)
    assert scores(documents, labels.limit(0)).where("score = 0.5").count() == len(rows)
    assert scores(nothing, labels).count() == 0


def test_good_documents_keep_their_columns(spark, mid_dir):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns
    shares = {r.quality: r.n for r in kept.join(labels, "doc_id").groupBy("quality").agg({"*": "count"}).toDF("quality", "n").collect()}
    assert shares[1] >= 0.95 * labels.where("quality = 1").count() and shares.get(0, 0) <= 0.2 * labels.where("quality = 0").count()


def test_revisits_take_the_latest_earlier_response(spark):
    # Made-up captures of one page under several spellings.
    records = [
        (1, "http://www.Site.example/a/#x", "2026-01-01 00:00:00", False, {"ETag": '"1"', "Content-Type": "text/html"}, "old"),
        (2, "https://site.example/a", "2026-01-02 00:00:00", False, {"ETag": '"2"', "Content-Type": "text/html"}, "new"),
        (3, "https://site.example:443/a", "2026-01-01 10:00:00", True, {"etag": 'W/"1"', "Content-Type": "x", "Date": "d"}, None),
        (4, "site.example/a", "2026-01-03 00:00:00", True, {"etag": '"1"'}, None),
        (5, "site.example/a", "2026-01-02 00:30:00", True, None, None),
        (6, "site.example/a", "2026-01-01 00:00:00", True, {}, None),
        (7, None, None, True, {}, None),
    ]
    schema = "record_id long, url string, captured_at string, is_revisit boolean, headers map<string,string>, body string"
    table = spark.createDataFrame(records, schema).selectExpr("* except (captured_at)", "cast(captured_at as timestamp) captured_at", "'clash' state")
    found = {r.record_id: r for r in resolve_revisits(table).collect()}
    assert {i: (r.source_id, r.state) for i, r in found.items()} == {
        3: (1, "resolved"), 4: (None, "changed"), 5: (2, "unchecked"), 6: (None, "missing"), 7: (None, "missing"),
    }
    assert found[3].headers == {"etag": 'W/"1"', "content-type": "text/html", "date": "d"}
    assert found[3].body_sha256 == hashlib.sha256(b"old").hexdigest()
    assert resolve_revisits(table.limit(0)).count() == 0
