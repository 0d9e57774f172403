"""Tokenizer and embedding operators against the libraries themselves and brute force."""

import base64
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chronofeat.llm import byte_bpe, token_alignment, whitening
from chronofeat.llm.subwords import byte_characters
from chronofeat.session import workspace

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts made up for the test.
ODD = ["a▁b c", " ", "   ", "x ", "　 　a  é 漢字  \n \n b\t c ", "nul\x00 z", "<s> <|endoftext|> <0x41>", "\n", " it's 🙂🙂  ok", "a  b​ c", "=" * 70, "ab" * 3000, None, ""]


def tokenizer_file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def odd_texts(spark, texts):
    every = dict(enumerate([*ODD, *texts.values()]))
    return every, spark.createDataFrame([(i, t, "x") for i, t in every.items()], "doc_id long, text string, ids string")


def test_byte_bpe_equals_tiktoken_and_decodes(odd_texts):
    import tiktoken

    texts, docs = odd_texts
    content = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    tokens = byte_bpe.read_ranks(content)
    assert tokens[300] == next(base64.b64decode(line.split()[0]) for line in content.splitlines() if line.endswith(b" 300"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    encoded = byte_bpe.encode(docs, tokens, spans=True).persist()
    decoded = {r.doc_id: r for r in byte_bpe.decode(encoded, tokens).collect()}
    for r in encoded.collect():
        text = texts[r.doc_id] or ""
        ids, starts, ends = (np.frombuffer(x, "<u4").tolist() for x in (r.ids, r.starts, r.ends))
        assert ids == library.encode_ordinary(text) and r.n_tokens == len(ids)
        assert bytes(decoded[r.doc_id].bytes) == text.encode() and decoded[r.doc_id].text == text
        for i, a, b in zip(ids, starts, ends):
            assert tokens[i] in text[a:b].encode() and len(text[a:b]) <= len(tokens[i])


def test_decoding_inside_a_character(spark):
    tokens = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    ids = [tokens.index(b"a"), tokens.index("é".encode()[:1])]
    rows = spark.createDataFrame([(1, bytearray(np.array(ids, "<u4").tobytes())), (2, None)], "doc_id long, ids binary")
    got = {r.doc_id: r for r in byte_bpe.decode(rows, tokens).collect()}
    assert got[1].text == "a�" and bytes(got[1].bytes) == b"a\xc3" and got[2].bytes is None


def brute_alignment(texts):
    import sentencepiece
    from tokenizers import Tokenizer

    a_tok, b_tok = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode()), sentencepiece.SentencePieceProcessor(model_proto=tokenizer_file("piece_bpe_32k.model"))
    a_tok.encode_special_tokens = True
    byte, aligned, counts = {c: b for b, c in byte_characters().items()}, {}, Counter()
    for key, text in texts.items():
        a = [(i, bytes(byte[c] for c in a_tok.id_to_token(i))) for i in a_tok.encode(f" {text}", add_special_tokens=False).ids]
        pieces = [(i, b_tok.id_to_piece(i)) for i in b_tok.encode(text or "")]
        b = [(i, bytes([int(p[3:5], 16)]) if b_tok.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
        if not text or any(b"".join(t for _, t in side) != f" {text}".encode() for side in (a, b)):
            aligned[key] = (0, 0, []), []
            continue
        ends = [np.cumsum([len(t) for _, t in side]) for side in (a, b)]
        groups, low = [], (0, 0)
        for end in sorted(set(ends[0]) & set(ends[1])):
            high = tuple(int(np.searchsorted(e, end)) + 1 for e in ends)
            groups.append(tuple([i for i, _ in side[x:y]] for side, x, y in zip((a, b), low, high)))
            low = high
        links = [(g[0][-1], g[1][-1]) for g in groups]
        counts.update(links)
        aligned[key] = (len(a), len(b), groups), links
    return aligned, counts


@pytest.mark.parametrize("broadcast_pairs", [10**6, 0])
def test_alignment_and_support(spark, odd_texts, broadcast_pairs):
    texts, docs = odd_texts
    want, counts = brute_alignment(texts)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    path = workspace(spark, "test-alignment")
    token_alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")).write.parquet(path)
    aligned = spark.read.parquet(path)
    support = {r.doc_id: tuple(r)[1:] for r in token_alignment.link_support(aligned, "doc_id", broadcast_pairs).collect()}
    for r in aligned.collect():
        (n_a, n_b, groups), links = want[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups) == (n_a, n_b, len(groups))
        assert r.groups == ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        expected = (len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
        assert support.get(r.doc_id, (0, 0, 0)) == expected


VECTORS = "vec_id long, embedding array<float>, key string, n int"


def test_whitening_equals_a_direct_solution(spark):
    rng = np.random.default_rng(4)
    vectors = [*rng.normal(0, 0.3, (40, 6)).astype(np.float32).tolist()]
    vectors += [vectors[0]] * 30  # copies weigh as much as they are many
    rows = [(i, v, "k", 1) for i, v in enumerate(vectors)]
    unusable = [(900, None, None, 1), (901, [0.0] * 5 + [None], None, 1), (902, [float("nan")] * 6, None, 1), (903, [float("inf")] * 6, None, 1)]
    table = spark.createDataFrame(rows + unusable, VECTORS)
    for count_copies in (True, False):
        fit = np.array(vectors if count_copies else vectors[:40], float)
        x, every = np.floor(64 * fit).astype(int) + 10**6, np.floor(64 * np.array(vectors, float)).astype(int) + 10**6
        n, sums = len(x), x.sum(0)
        values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
        want = (every - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        got = whitening.whiten(table, 4, count_copies).collect()
        assert len(got) == 4 * len(vectors) and {r.vec_id for r in got} == set(range(len(vectors)))
        for r in got:
            assert abs(r.whitened) == pytest.approx(abs(want[r.vec_id, r.component - 1]), abs=1e-9)
            assert r.deviation == sum(int(d) ** 2 for d in n * every[r.vec_id] - sums) and r.n == n
            assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum()) and r.identity_error < 1e-9


def test_whitening_without_variance_or_vectors(spark):
    same = spark.createDataFrame([(i, [0.5, 0.25], None, 1) for i in range(3)], VECTORS)
    got = whitening.whiten(same).collect()
    assert len(got) == 6 and all(r.whitened is None and r.deviation == 0 and r.explained == 0 for r in got)
    assert whitening.whiten(same.limit(0)).count() == 0
    with pytest.raises(ValueError):
        whitening.whiten(same.union(same.withColumn("embedding", F.array(F.lit(1.0)))))


def test_empty_tables(docs):
    tokens = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    none = docs.limit(0)
    assert byte_bpe.decode(byte_bpe.encode(none, tokens), tokens).count() == 0
    assert token_alignment.align_tokens(none, tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")).count() == 0
