"""Ranked search, stored token ids and aligned tokenizers against plain versions of the same work."""

from __future__ import annotations

import hashlib
import json
import os
import random
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from cartwright.llm import jobs
from cartwright.llm.lexical_search import RANKED_DOCUMENTS_SQL, candidates, ranked_search, summed
from cartwright.llm.lexical_search import _Postings as Postings
from cartwright.llm.packing import byte_letters
from cartwright.llm.token_alignment import align_tokens
from cartwright.llm.token_store import PerfectHash, fingerprints, read_tokens, write_tokens
from tokenizers import Tokenizer

#: Made up for the test: white space of all kinds, special tokens spelled out, scripts, odd marks and long runs.
ODD_TEXTS = [
    None, "", " ", "   ", "a  b\n\n  c \t d ", "<|endoftext|> x<|endoftext|>", "é à  b　   c “q” d", "a▁b", "日本語 テキスト  です 。 ①ﬁ 🎉 x",
    "it's we'll  'S", "\u0085 x   y \x00 z", "<0x41> <s> </s> <unk>", "Привет мир  снова ", "a " * 20_000, "x" * 5_000, "\r\n a \r\n\r\n  b", "\xa0 \xa0  a", "a", "a",
]


@pytest.fixture(scope="module")
def files():
    return jobs.tokenizer_file("byte_bpe_50k.json").read_text(), jobs.tokenizer_file("piece_bpe_32k.model").read_bytes()


def rows_of(spark, texts, schema="doc_id bigint, text string, id string, score double, query int"):
    return spark.createDataFrame([(k, t, "clash", 0.5, 1) for k, t in enumerate(texts)], schema)


def statement(folder):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return sorted(con.execute(RANKED_DOCUMENTS_SQL).fetchall())


def test_ranked_search_matches_its_statement(spark, sf001):
    assert sorted(map(tuple, jobs.benchmark_sources(spark, sf001).collect())) == statement(sf001)


def test_ranked_search_over_odd_rows(spark, tmp_path):
    rng = random.Random(3)
    docs = [*ODD_TEXTS, *(" ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.choice([3, 40, 900]))) for _ in range(300))]
    docs += docs[-20:]
    items = [None, "", "...", "nowhere", "w1 w2 W3 w40", "A a,a", " ".join(f"w{k}" for k in range(200))]
    rows_of(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    rows_of(spark, items, "item_id bigint, text string, id string, score double, query int").write.parquet(f"{tmp_path}/benchmark.parquet")
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tmp_path}/{name}.parquet/*.parquet')")
    got = sorted(map(tuple, jobs.benchmark_sources(spark, str(tmp_path)).collect()))
    assert got == sorted(con.execute(RANKED_DOCUMENTS_SQL).fetchall())
    assert {r[0] for r in got} == {4, 5, 6}


def test_search_without_documents_or_items(spark):
    docs, items = rows_of(spark, ["a b"]), rows_of(spark, ["a"], "item_id bigint, text string, id string, score double, query int")
    assert ranked_search(docs.limit(0), items).count() == 0
    assert ranked_search(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in ranked_search(docs, items).collect()] == [(0, 1, 0)]


def test_skipping_loses_no_document_and_skips_most():
    rng = np.random.default_rng(1)
    n = 20_000
    lists = [Postings(np.sort(rng.choice(n, size, replace=False)), rng.integers(1, most, size)) for size, most in ((50, 9000), (400, 5000), (9000, 300), (15_000, 90), (18_000, 40))]
    whole = summed(lists)
    best, seen = [], 0

    def keep(docs, scores):
        nonlocal best, seen
        seen += len(docs)
        best = sorted([*best, *zip((-scores).tolist(), docs.tolist(), strict=True)])[:10]
        return -best[-1][0] if len(best) == 10 else 0

    candidates(lists, n, 0, keep)
    assert best == sorted(zip((-whole.gains).tolist(), whole.docs.tolist(), strict=True))[:10]
    assert seen < n / 20


def test_perfect_hash_has_no_gaps():
    for n in (0, 1, 63, 5000):
        keys = np.unique(np.random.default_rng(n).integers(0, 2**63, n, np.uint64))
        found = PerfectHash.build(keys)(keys)
        assert sorted(found.tolist()) == list(range(len(keys)))
    assert len(np.unique(fingerprints(keys))) > 4990
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([1, 1], np.uint64))


@pytest.mark.parametrize("roll_bytes", [1, 1 << 28])
def test_stored_tokens_come_back(spark, tmp_path, files, roll_bytes):
    docs, folder = rows_of(spark, ODD_TEXTS), f"{tmp_path}/tokens"
    write_tokens(docs, folder, files[0], roll_bytes=roll_bytes)
    tokenizer, want, start = Tokenizer.from_str(files[0]), [], 0
    for k, text in enumerate(ODD_TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((k, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = [(*r[:3], zlib.crc32(r[3])) for r in read_tokens(spark, folder, docs).collect()]
    assert sorted(got) == want
    asked = spark.createDataFrame([(3,), (3,), (-1,), (99,), (None,)], "doc_id bigint")
    assert [r["doc_id"] for r in read_tokens(spark, folder, asked).collect()] == [3]
    raw = b"".join(open(f"{folder}/{name}", "rb").read() for name in sorted(os.listdir(folder)) if name.endswith(".ids"))
    assert len(raw) == 2 * start


def test_repeated_and_missing_keys_are_found_together(spark, tmp_path, files):
    docs = spark.createDataFrame([(None, "a"), (None, "b"), ("x", "c c"), ("x", None), ("é", "d")], "doc_id string, text string")
    write_tokens(docs, f"{tmp_path}/named", files[0])
    got = read_tokens(spark, f"{tmp_path}/named", spark.createDataFrame([(None,), ("x",), ("y",)], "doc_id string")).collect()
    assert sorted((r["doc_id"] or "", r["start"], r["n_tokens"]) for r in got) == [("", 0, 2), ("", 2, 2), ("x", 4, 1), ("x", 5, 3)]
    write_tokens(docs.limit(0), f"{tmp_path}/none", files[0])
    assert read_tokens(spark, f"{tmp_path}/none", docs).count() == 0


def plainly_aligned(rows, tokenizer_json, piece_model):
    """The same columns from nested loops over the tokens of the libraries' own calls."""
    from sentencepiece import SentencePieceProcessor

    first, second = Tokenizer.from_str(tokenizer_json), SentencePieceProcessor(model_proto=piece_model)
    first.encode_special_tokens = True
    letters = {letter: byte for byte, letter in byte_letters().items()}
    spelled = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    found, links, pairs = {}, defaultdict(list), Counter()
    for doc, text in rows:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        sides = [[bytes(letters[c] for c in first.id_to_token(i)) for i in a], [spelled(i) for i in b]]
        if not text or any(b"".join(side) != f" {text}".encode() for side in sides):
            found[doc] = (0, 0, 0, 0, "")
            continue
        ends = [np.cumsum([len(t) for t in side]).tolist() for side in sides]
        starts = [[0, *e[:-1]] for e in ends]
        j = 0
        for i, token in enumerate(a):
            while ends[1][j] <= starts[0][i]:
                j += 1
            k = j
            while k < len(b) and starts[1][k] < ends[0][i]:
                links[doc].append((token, b[k]))
                k += 1
        groups, x, y = [], 0, 0
        for end in sorted({*ends[0]} & {*ends[1]}):
            to = [ends[0].index(end, x) + 1, ends[1].index(end, y) + 1]
            groups.append("|".join(",".join(map(str, own)) for own in (a[x : to[0]], b[y : to[1]])))
            x, y = to
        found[doc] = (len(a), len(b), len(groups), len(links[doc]), hashlib.sha256(";".join(groups).encode()).hexdigest())
        pairs.update(links[doc])
    best = Counter()
    for (_, b), n in pairs.items():
        best[b] = max(best[b], n)
    return {doc: (*row, sum(pairs[p] == best[p[1]] for p in links[doc]), sum(pairs[p] for p in links[doc])) for doc, row in found.items()}


def test_alignment_matches_plain_loops(spark, sf001, files):
    odd = rows_of(spark, ODD_TEXTS)
    assert {r[0]: tuple(r[1:]) for r in align_tokens(odd, *files).collect()} == plainly_aligned(enumerate(ODD_TEXTS), *files)
    assert json.loads(align_tokens(odd.limit(0), *files).toPandas().to_json(orient="values")) == []
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert {r[0]: tuple(r[1:]) for r in jobs.aligned_tokens(spark, sf001).collect()} == plainly_aligned(rows, *files)
