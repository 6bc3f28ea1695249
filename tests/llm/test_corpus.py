"""Passages, near-duplicates, tokens, languages, packing and archives against direct computation."""

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from custlytics.llm import bpe_transducer, components, language_id, order_minhash, packing, page_archive, repeated_spans, trie_token_counts

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Made-up texts that are hard to cut into words.
HARD = [None, "", " ", "\n\n", "a  b", "a   b", "a \n", "foo\t\tbar", " lead", "trail ", "a<|endoftext|>b", "\x1fhey",
        "a" * 3000, "ab" * 2000, " " * 500 + "x", "　x   y", "it's we'll", "\x00\x01", "😀😃 é", "-" * 777, "\r\nfoo\r\n"]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    def write(texts):
        path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(path)
        return spark.read.parquet(path)
    return write


def test_repeated_passages(store):
    pick = random.Random(5)
    shared = [f"s{pick.randrange(999)}" for _ in range(300)]
    texts = [None, "", "a " * 200, "a b " * 40]
    for _ in range(120):
        at, own = pick.randrange(260), [f"u{pick.randrange(9999)}" for _ in range(40)]
        texts.append(" ".join(own[:pick.randrange(30)] + shared[at:at + pick.randrange(20, 120)] + own))
    words = [(t or "").split() for t in texts]
    times = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    got = {r.doc_id: r for r in repeated_spans.remove_repeats(store(texts)).collect()}
    for n, w in enumerate(words):
        gone = {j for i in range(len(w) - 34) if times[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        assert got[n].n_removed == len(gone) and got[n].n_words == len(w)
        assert got[n].kept_text == " ".join(x for i, x in enumerate(w) if i not in gone)


def test_near_duplicates(store):
    pick = random.Random(6)
    base = [[f"w{pick.randrange(5000)}" for _ in range(200)] for _ in range(20)]
    edited = lambda w: [f"e{pick.randrange(9999)}" if pick.random() < 0.01 else x for x in w]
    texts = [" ".join(edited(w)) for w in base for _ in range(6)] + [None, "", "one two", "one two", "two one"]
    sets = []
    for t in texts:
        w, seen = (t or "").split(), Counter()
        labels = set()
        for i in range(max(1, len(w) - 4)):
            labels.add((tuple(w[i:i + 5]), seen[tuple(w[i:i + 5])]))
            seen[tuple(w[i:i + 5])] += 1
        sets.append(labels if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and len(a & b) >= 0.8 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    got = {r.doc_id: r.class_id for r in order_minhash.near_duplicate_classes(store(texts)).collect()}
    same = lambda names: sorted(sorted(i for i in range(len(texts)) if names[i] == n) for n in set(names))
    assert same([got[i] for i in range(len(texts))]) == same(group)


def test_similar_short_texts_share_an_entry():
    entries = lambda s: {*order_minhash.sketch(s).tolist(), *order_minhash.few_entries(s).tolist()}
    pick = np.random.default_rng(7)
    for count in (5, 6, 9):
        for _ in range(1000):
            shingles = pick.integers(0, 2 ** 63, count, np.uint64)
            assert entries(shingles) & entries(np.delete(shingles, pick.integers(count)))


def test_rows_keep_their_number_when_files_are_cut_anew(spark, store, monkeypatch):
    # Each stored step changes how later scans are cut, as executors that join or leave do.
    texts = [" ".join(f"w{n}x{i}" for i in range(50)) for n in range(40)] + [" ".join(f"c{i}" for i in range(50))] * 3
    docs = store(texts).repartition(6).sortWithinPartitions("doc_id")
    path = components.shared_dir(spark, "cut_anew")
    docs.write.parquet(path)
    size = "spark.sql.files.maxPartitionBytes"
    before, write = spark.conf.get(size), components.stored

    def stored(rows, name):
        found = write(rows, name)
        spark.conf.set(size, "1g" if spark.conf.get(size) == "1k" else "1k")
        return found

    for module in (components, order_minhash, repeated_spans):
        monkeypatch.setattr(module, "stored", stored)
    try:
        spark.conf.set(size, "1k")
        left = sorted(r.text for r in order_minhash.drop_near_duplicates(spark.read.parquet(path)).collect())
        spark.conf.set(size, "1k")
        removed = {r.doc_id: r.n_removed for r in repeated_spans.remove_repeats(spark.read.parquet(path)).collect()}
    finally:
        spark.conf.set(size, before)
    assert left == sorted(set(texts))
    assert removed == {n: 50 * (n >= 40) for n in range(43)}


def test_bpe_matches_library_and_decodes(store):
    library = Tokenizer.from_file(BYTE_BPE)
    docs = store(HARD)
    for r in bpe_transducer.decode(bpe_transducer.encode(docs, BYTE_BPE), BYTE_BPE).collect():
        ids = library.encode(HARD[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False), repr(HARD[r.doc_id])


def test_packing_covers_every_token_once(store, spark, small):
    library = Tokenizer.from_file(BYTE_BPE)
    texts = HARD + [r.text for r in spark.read.parquet(f"{small}/documents.parquet").limit(100).collect()]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(store(texts), BYTE_BPE).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length, r.sequence_length))
    for n, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        assert sum((part for _, part in sorted(pieces[n])), []) == ids
    short = 0
    for rows in sequences.values():
        end = 0
        for offset, length, size in sorted(rows):
            assert offset == end and size in packing.TIERS
            end += length
        short += end < size
    assert short <= 3  # one per task


def test_unigram_counts_match_library(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    scores = trie_token_counts.unigram_scores(docs, PIECES)
    model = SentencePieceProcessor(model_file=PIECES)
    uses = Counter(piece for r in docs.collect() for w in (r.text or "").split() for piece in model.encode(w, out_type=str))
    (top, n), (other, m) = uses.most_common(40)[::39]
    assert math.isclose(scores[top] - scores[other], math.log((n + 1) / (m + 1)))
    every_byte = [(f"<0x{i:02X}>", -1e4) for i in range(256)]
    library = Tokenizer(Unigram([("<unk>", 0.0), *scores.items(), *every_byte], unk_id=0, byte_fallback=True))
    words = list({w for r in spark.read.parquet(f"{small}/documents.parquet").limit(60).collect() for w in r.text.split()})
    words += ["日本", "x😀y", "a" * 300]
    assert trie_token_counts.count_tokens(words, scores).tolist() == [len(library.encode("▁" + w).ids) for w in words]


def test_language_sample_ignores_copies_and_row_order(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("text", "lang")
    a = language_id.fit(docs, sample_per_language=20)
    b = language_id.fit(docs.union(docs.limit(30)).repartition(7), sample_per_language=20)
    assert a.languages == b.languages and (a.centroids == b.centroids).all()


def test_languages_on_held_out_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    model = language_id.fit(docs.filter("doc_id % 2 = 0"))
    rows = language_id.predict(docs, model).join(docs, "doc_id").filter("doc_id % 2 = 1").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.95 * len(rows)
    blank = spark.createDataFrame([(1, None), (2, "123 !?")], "doc_id long, text string")
    assert {r.lang_pred for r in language_id.predict(blank, model).collect()} == {language_id.UNDETERMINED}


def test_archive_round_trip(spark, tmp_path):
    # Invented pages; one payload looks like a record of its own.
    html = ["x" * 1500, "x" * 1500, "small", "small", None, "a\r\n\r\nWARC/1.1\r\n", "é" * 600]
    pages = spark.createDataFrame([(i, f"http://ex.org/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    page_archive.write_archive(pages, str(tmp_path / "archive"))
    records = page_archive.read_archive(spark, str(tmp_path / "archive"))
    got = {r.page_id: r for r in records.collect()}
    assert all(bytes(got[i].payload).decode() == (h or "") for i, h in enumerate(html))
    assert (got[0].record_type, got[0].refers_to, got[1].record_type) == ("revisit", 1, "response")
    assert spark.read.parquet(str(tmp_path / "archive" / "payloads")).count() == len(set(html))
    page_archive.export_warc(records, str(tmp_path / "warc"))
    found = 0
    for part in (tmp_path / "warc").glob("part-*"):
        rest = part.read_bytes()
        while rest:
            header, _, rest = rest.partition(b"\r\n\r\n")
            length = int(header.rsplit(b"Content-Length: ")[1])
            assert header.startswith(b"WARC/1.1") and rest[length:length + 4] == b"\r\n\r\n"
            rest, found = rest[length + 4:], found + 1
    assert found == len(html)


def test_archive_refuses_a_damaged_header(spark, tmp_path):
    # Invented pages; one header gets a wrong length.
    folder, damaged = str(tmp_path / "archive"), str(tmp_path / "damaged")
    pages = spark.createDataFrame([(1, "http://ex.org/1", "hello"), (2, None, "")], "page_id long, url string, html string")
    page_archive.write_archive(pages, folder)
    headers = spark.read.parquet(f"{folder}/headers")
    header = F.regexp_replace(headers["header"].cast("string"), "Content-Length: 5", "Content-Length: 6")
    headers.withColumn("header", header.cast("binary")).write.parquet(f"{damaged}/headers")
    spark.read.parquet(f"{folder}/payloads").write.parquet(f"{damaged}/payloads")
    assert page_archive.read_archive(spark, folder).count() == 2
    with pytest.raises(Exception, match="damaged header of <urn:page:1>"):
        page_archive.read_archive(spark, damaged).collect()


def test_rows_are_chosen_by_bitmap_and_by_join(spark, monkeypatch):
    rows = spark.range(0, 100_000, 7, 4).withColumnRenamed("id", "row").union(spark.createDataFrame([((5 << 33) + 3,)], "row long"))
    chosen = rows.filter("row % 3 = 0")
    for limit in (components.BITMAP_LIMIT, 0):
        monkeypatch.setattr(components, "BITMAP_LIMIT", limit)
        assert components.among(rows, chosen).exceptAll(chosen).count() == 0
        assert components.among(rows, chosen).count() == chosen.count()
        assert components.among(rows, chosen, inside=False).exceptAll(rows.filter("row % 3 <> 0")).count() == 0
        assert components.among(rows, chosen.limit(0)).count() == 0


def test_near_duplicates_of_real_documents_are_all_found(spark, small):
    """Every pair of documents that an all-pairs comparison links lies in one class."""
    docs = spark.read.parquet(f"{small}/documents.parquet")
    got = {r.doc_id: r.class_id for r in order_minhash.near_duplicate_classes(docs).collect()}
    labels = {}
    for r in docs.collect():
        words, seen = (r.text or "").split(), Counter()
        labels[r.doc_id] = set()
        for i in range(max(1, len(words) - 4) if words else 0):
            shingle = tuple(words[i:i + 5])
            labels[r.doc_id].add((shingle, seen[shingle]))
            seen[shingle] += 1
    # The operator also wants common shingles in the same order, which these documents' copies keep.
    links = [(a, b) for a in labels for b in labels if a < b and labels[a] and
             len(labels[a] & labels[b]) >= 0.8 * len(labels[a] | labels[b])]
    assert links and all(got[a] == got[b] for a, b in links)


def test_smallest_of_each_run_takes_little_memory():
    import tracemalloc

    import numpy as np

    from custlytics.llm.repeated_spans import _paths
    hashes = np.random.default_rng(1).integers(0, 1 << 60, 500_000).astype(np.uint64)
    tracemalloc.start()
    paths = _paths(np.array([0, len(hashes)]), hashes)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert paths[2].sum() == len(hashes) - 34
    assert peak < 24 * hashes.nbytes, peak / hashes.nbytes
