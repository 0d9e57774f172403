"""The jobs and the pipeline over a small folder of tables, against brute-force versions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from chronofeat.llm import jobs
from chronofeat.session import workspace

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Words made up for the test, of two invented languages.
LANGUAGES = {"aa": [f"{a}{b}o" for a in "bdfgklm" for b in "aeiou"], "bb": [f"x{a}{b}zh" for a in "wrtp" for b in "yuqvj"]}


@pytest.fixture(scope="module")
def folder(spark):
    """Tables made up for the test, with nulls, empty, very long and repeated texts."""
    rng = random.Random(8)
    text = lambda lang, n: " ".join(rng.choice(LANGUAGES[lang]) for _ in range(n))
    rows = [(i, text(lang, rng.randrange(30, 90)), lang, rng.choice(["s", "s", "s", "t", None])) for i in range(60) for lang in [rng.choice("ab") * 2]]
    items = [(1, text("aa", 14)), (2, "Only Three WORDS"), (3, None), (4, "")]
    rows += [(60, None, None, "t"), (61, "", "aa", None), (62, text("bb", 30_000), "bb", "s"), (63, rows[3][1], rows[3][2], "u"), (64, "... 12", None, "u")]
    rows += [(65, f"{text('aa', 30)}, {items[0][1].upper()}! {text('aa', 20)}", "aa", "s"), (66, f"{text('bb', 40)} only three; words", "bb", "s")]
    changed = rows[5][1].split()
    rows += [(67, " ".join([*changed, "end"]), rows[5][2], "t")]
    path = workspace(spark, "test-tables")
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], schema).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    page = "<html><nav>menu</nav><article><p>Own text {0}</p></article></html>"
    pages = [(i, f"http://host{i % 2}/{i}", page.format(i // 2) if i != 5 else None) for i in range(8)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    spark.createDataFrame([(i, [rng.gauss(0, 1) for _ in range(3)]) for i in range(20)], "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return path


@pytest.fixture(scope="module")
def rows(spark, folder):
    return {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def result(df, columns, key="doc_id"):
    assert df.columns[: len(columns)] == columns
    found = df.collect()
    assert len({r[key] for r in found}) == len(found)
    return {r[key]: tuple(r)[: len(columns)] for r in found}


def fold(doc_id, n):
    return zlib.crc32(str(doc_id).encode()) % n


def test_mix_sources(spark, folder, rows):
    sizes = {i: len(WORD.findall(r.text or "")) for i, r in rows.items()}
    by_source = Counter()
    for i, r in rows.items():
        by_source[r.source] += sizes[i]
    ordered = sorted(by_source, key=lambda s: (s is None, s or ""))
    weights, targets, left = {s: (5, 2, 1)[i % 3] for i, s in enumerate(ordered)}, {}, sum(sizes.values())
    while True:  # share what is left among the sources that aren't full yet
        share = {s: left * w / sum(weights.values()) for s, w in weights.items()}
        full = [s for s in share if share[s] > 3 * by_source[s]]
        if not full:
            break
        for s in full:
            targets[s] = 3.0 * by_source[s]
            left -= targets[s]
            del weights[s]
    targets |= share
    got = result(jobs.mix_sources(spark, folder), ["doc_id", "size", "source_size", "target", "taken"])
    taken = Counter()
    for i, r in rows.items():
        _, size, source_size, target, words = got[i]
        assert (size, source_size) == (sizes[i], by_source[r.source]) and target == pytest.approx(targets[r.source]) and words <= 3 * size
        taken[r.source] += words
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())


def test_benchmark_contamination(spark, folder, rows):
    windows = defaultdict(set)
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        words = PLAIN.findall((item.text or "").translate(LOWER))
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[i : i + n])].add(str(item.item_id))
    got = result(jobs.benchmark_contamination(spark, folder), ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])
    for i, r in rows.items():
        words, hit, items = PLAIN.findall((r.text or "").translate(LOWER)), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(words) - n + 1):
                if found := windows.get(tuple(words[at : at + n])):
                    hit |= set(range(at, at + n))
                    items |= found
        assert got[i] == (i, len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit))
    assert got[65][2] == 14 and got[66][2] == 3


def test_language_model_scores(spark, folder, rows):
    got = result(jobs.language_model_scores(spark, folder), ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    tokens = {i: [*WORD.findall((r.text or "").translate(LOWER)), None] for i, r in rows.items()}
    counts = Counter(t for i, ts in tokens.items() if fold(i, 7) != 2 for t in ts)
    total = sum(counts.values())
    for i, ts in tokens.items():
        assert got[i][:5] == (i, fold(i, 7) == 2, len(ts), sum(t in counts for t in ts), total)
        assert got[i][5] == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in ts)) and got[i][6] < 0


def test_identify_languages(spark, folder, rows):
    got = result(jobs.identify_languages(spark, folder), ["doc_id", "held_out", "lang_pred", "score"])
    for i, r in rows.items():
        want = r.lang if re.search("[a-z]", r.text or "") else "und"
        assert got[i][:3] == (i, fold(i, 3) == 1, want) and 0 <= got[i][3] <= 1


def test_groups_and_repeats(spark, folder, rows):
    got = result(jobs.exact_duplicates(spark, folder), ["doc_id", "keep_id", "group_size", "kept", "text_sha256"])
    for i, r in rows.items():
        group = [j for j, other in rows.items() if (other.text or "") == (r.text or "")]
        assert got[i] == (i, max(group), len(group), i == max(group), hashlib.sha256((r.text or "").encode()).hexdigest())
    near = {r.doc_id: r.class_id for r in jobs.near_duplicates(spark, folder).collect()}
    assert near[63] == near[3] == 3 and near[67] == near[5] == 5 and len(set(near.values())) >= len(rows) - 4
    removed = result(jobs.repeated_passages(spark, folder), ["doc_id", "n_words", "n_removed", "kept_sha256"])
    assert removed[63][1] == removed[63][2] > 0 and removed[63][3] == hashlib.sha256(b"").hexdigest() and removed[3][2] == 0


def test_pages(spark, folder):
    texts = result(jobs.page_texts(spark, folder), ["page_id", "url", "text", "n_chars"], "page_id")
    assert texts[4][2:] == ("Own text 2", 10) and texts[5][2:] == ("", 0)
    html = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    import base64

    got = result(jobs.warc_round_trip(spark, folder), ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"], "page_id")
    for i, body in html.items():
        first = min(j for j, other in html.items() if other == body)
        kind = ("response", None) if first == i else ("revisit", first)
        assert got[i] == (i, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), *kind)


def test_token_jobs(spark, folder, rows):
    counted = result(jobs.document_token_counts(spark, folder), ["doc_id", "n_bytes", "n_tokens", "over_limit"])
    encoded = result(jobs.byte_bpe_round_trip(spark, folder), ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    aligned = result(jobs.token_alignments(spark, folder), ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])
    for i, r in rows.items():
        text = (r.text or "").encode()
        assert counted[i][1] == len(text) and counted[i][3] == (counted[i][2] > 4096) and encoded[i][3] == hashlib.sha256(text).hexdigest()
        assert aligned[i][2] == counted[i][2] and aligned[i][3] == aligned[i][4] and (aligned[i][7] == "") == (not text)
    assert {len(r.asDict()) for r in jobs.whitened_embeddings(spark, folder).collect()} == {7}


def test_pipeline_keeps_clean_documents(spark, folder, rows):
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs_after = stage(spark, docs, folder)
        assert docs_after.columns == docs.columns
        left[name] = {r.doc_id for r in docs_after.collect()}
    assert set(rows) - left["language"] == {60, 61, 64}
    assert len(left["exact copies"] & {3, 63}) == 1 and len(left["exact copies"]) == len(rows) - 2  # no text: one document stays
    assert len(left["near copies"] & {5, 67}) == 1
    assert set(rows) - left["benchmark passages"] == {65, 66}
    out = corpus_pipeline.run(spark, folder).collect()
    used = {part.doc_id for r in out for part in r.documents}
    assert used and not used & {60, 61, 64, 65, 66} and not {3, 63} <= used and not {5, 67} <= used
    assert all(len(r.text.split(" ")) == r.n_words for r in out)


def test_pipeline_stages_take_an_empty_table(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
