"""Quality rules, exact duplicates and personal data against plain Python over odd rows."""

import hashlib
import re

import pytest

from custlytics.llm import content_sort, jobs, personal_data, quality_rules

DOCS = "doc_id long, text string, row long, content string, _row string"

# Texts made up for these tests; addresses, numbers and cards are invented.
ODD = [None, "", " \n\t", "one", "same text here", "same  text\nhere", "same text here", "a b c d e f g h " * 30,
       "x" * 5000, "line one\nline one\n\nline one", "é😀 bob@ex.org, 10.0.0.1 and +44 20 7946 0958.",
       "4111 1111 1111 1111 a@b.c_d@e.f 1.2.3.4.5.6.7.8 1.2.3.256", "### $$$ junk%%% " * 20]


@pytest.fixture(scope="module")
def odd_docs(spark, tmp_path_factory):
    rows = [(i if i else None, t, 7, "clash", "clash") for i, t in enumerate(ODD)]
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame([*rows, rows[4]], DOCS).write.parquet(path)
    return spark.read.parquet(path)


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows, covered = {}, set()
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    for places in windows.values():
        if len(places) > 1:
            covered.update(j for i in places for j in range(i, i + 8))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(covered))


def test_quality_measures(odd_docs):
    got = quality_rules.measure(odd_docs).select(*quality_rules.MEASURES).collect()
    assert sorted(map(tuple, got)) == sorted(measures(r.text) for r in odd_docs.collect())


def test_quality_filter_and_ablation(odd_docs, small, spark):
    kept = quality_rules.keep_good(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == quality_rules.ledger(odd_docs).filter(quality_rules.passes()).count()
    rows = quality_rules.ledger(spark.read.parquet(f"{small}/documents.parquet")).cache()
    effect = {r["rule"]: r for r in quality_rules.ablation(rows).collect()}
    assert effect["too_few_words"]["failed"] == rows.filter("n_words < 20").count()
    assert sum(r["rejected_by_it_alone"] for r in effect.values()) <= rows.filter(~quality_rules.passes()).count()


def test_exact_duplicates(odd_docs):
    got = content_sort.duplicate_groups(odd_docs).collect()
    strip = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    sizes = {}
    for r in odd_docs.collect():
        sizes[strip(r.text)] = sizes.get(strip(r.text), 0) + 1
    digest = {hashlib.sha256(t.encode()).hexdigest(): n for t, n in sizes.items()}
    assert len(got) == odd_docs.count()
    assert all(r.group_size == digest[r.text_sha256] for r in got)
    assert sum(r.kept for r in got) == len(sizes)
    assert {r.keep_id for r in got if r.doc_id in (4, 5, 6)} == {5 if len(ODD[5]) > len(ODD[4]) else 4}
    left = content_sort.drop_duplicates(odd_docs)
    assert left.count() == len(sizes) and left.columns == odd_docs.columns


def test_personal_data_spans(odd_docs):
    found = {r.doc_id: [(personal_data.LABELS[s.kind], s.match) for s in r.base_spans]
             for r in personal_data.find_personal_data(odd_docs).collect()}
    assert found[10] == [("email", "bob@ex.org"), ("ip", "10.0.0.1"), ("phone", "+44 20 7946 0958")]
    assert found[11] == [("card", "4111 1111 1111 1111"), ("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"),
                         ("ip", "5.6.7.8")]
    assert found[1] == [] and found[None] == []
    clean = {r.doc_id: r.text for r in personal_data.sanitise(odd_docs).collect()}
    assert clean[10] == "é😀 [email], [ip] and [phone]." and clean[None] is None and clean[3] == "one"


def test_revealing_term_is_removed(spark, tmp_path):
    # Invented notes: "zanzibar" only ever stands near one address, "meeting" near many.
    notes = [f"{a} talk with zanzibar office jo@ex.org {b} meeting" for a, b in zip("abcdef", "uvwxyz")]
    others = [f"plain meeting with office number {i} and talk {i}" for i in range(60)]
    path = str(tmp_path / "notes.parquet")
    spark.createDataFrame(list(enumerate(notes + others)), "doc_id long, text string").write.parquet(path)
    clean = [r.text for r in personal_data.sanitise(spark.read.parquet(path)).collect()]
    assert sum("[term]" in t for t in clean) == len(notes)
    assert not any("zanzibar" in t for t in clean) and all("meeting" in t for t in clean)


@pytest.fixture
def sanitised(spark, tmp_path):
    def run(texts):
        path = str(tmp_path / "notes.parquet")
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(path)
        return {r.doc_id: r.text for r in personal_data.sanitise(spark.read.parquet(path)).collect()}
    return run


def test_address_that_occurs_once(sanitised):
    # Invented notes: one address, seen once, beside a word that stands nowhere else.
    clean = sanitised(["plain meeting with zanzibar jo@ex.org today"] + [f"plain meeting with number {i} today" for i in range(60)])
    assert clean[0] == "plain meeting with [term] [email] today"


def test_one_sighting_among_few_texts_proves_nothing(sanitised):
    assert sanitised(["mail jo@ex.org now", "other text"])[0] == "mail [email] now"  # invented address


def test_copies_do_not_hide_a_revealing_word(sanitised):
    # Invented notes: 50 different ones beside one address, one of them copied 100 times.
    notes = [f"{n} plain zanzibar jo@ex.org {n}" for n in range(50)]
    clean = sanitised(notes + notes[:1] * 99 + [f"plain number {i}" for i in range(300)])
    assert sum("[term] [email]" in t for t in clean.values()) == 149 and not any("zanzibar" in t for t in clean.values())


def test_revealing_word_is_removed_from_the_whole_text(sanitised):
    # Invented notes: the name stands beside the address, at the start, in brackets and far away.
    far = "plain meeting with number " * 9
    clean = sanitised([f"Zanzibar met (zanzibar) jo@ex.org {far}and \"Zanzibar\"", "jo@ex.org (quagmire", "Quagmire: jo@ex.org"]
                      + [f"plain meeting with number {i}" for i in range(60)])
    assert clean[0] == f"[term] met ([term]) [email] {far}and \"[term]\""
    assert clean[1] == "[email] ([term]" and clean[2] == "[term]: [email]"


def test_revealing_word_far_from_the_entity(sanitised):
    # Invented notes: the name only ever stands far away from the address.
    far = "plain meeting with number " * 9
    clean = sanitised([f"Zanzibar {far} jo@ex.org"] * 2 + [f"jo@ex.org {far} zanzibar {i}" for i in range(3)]
                      + [f"plain meeting with number {i}" for i in range(60)])
    assert clean[0] == clean[1] == f"[term] {far} [email]" and clean[2] == f"[email] {far} [term] 0"


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    for job in (jobs.document_quality, jobs.exact_duplicates, jobs.document_personal_data, jobs.packed_sequences,
                jobs.near_duplicates, jobs.page_records, jobs.document_token_counts, jobs.document_languages,
                jobs.bpe_round_trip, jobs.repeated_passages):
        assert job(spark, str(tmp_path)).count() == 0, job.__name__


def test_personal_data_work_grows_with_the_text(spark, tmp_path):
    # Invented addresses; non-ASCII text around them, so characters and bytes differ.
    import time

    def seconds(n):
        text = "é😀 " + " ".join(f"10.{i % 200}.{i // 200 % 200}.7 wörd{i}" for i in range(n))
        path = str(tmp_path / f"long{n}.parquet")
        spark.createDataFrame([(1, text, "clash", 3)], "doc_id long, text string, base_spans string, term_spans int").write.parquet(path)
        start = time.time()
        row = personal_data.sanitise(spark.read.parquet(path)).first()
        assert row.text == re.sub(r"10(\.\d+){3}", "[ip]", text) and (row.base_spans, row.term_spans) == ("clash", 3)
        return time.time() - start

    seconds(100)
    assert seconds(20_000) < 8 * seconds(5_000) + 5


@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_base_patterns_against_plain_python(spark, request, dataset):
    docs = spark.read.parquet(f"{request.getfixturevalue(dataset)}/documents.parquet")

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9](?:[\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    want = sorted((r.doc_id or -1, tuple(sorted((m.start(), k, m.end()) for k, (pattern, valid) in enumerate(kinds.values())
                                               for m in re.finditer(pattern, r.text or "") if valid(m[0])))) for r in docs.collect())
    got = sorted((r.doc_id or -1, tuple((s.start, s.kind, s.end) for s in r.base_spans))
                 for r in personal_data.find_personal_data(docs).collect())
    assert got == want
