"""Near copies, packing, encoding, scoring and classifiers over small made-up texts."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from cartwright.llm import jobs
from cartwright.llm.domain_scores import cross_entropy_difference
from cartwright.llm.language import UNKNOWN, fit_languages, held_out, identify_languages, letter_features
from cartwright.llm.linear import margins
from cartwright.llm.links import cells
from cartwright.llm.packing import pack_documents, packing_plan
from cartwright.llm.pieces import Pieces, decode_pieces, encode_pieces
from cartwright.llm.quality import fit_quality, score_quality, text_view
from cartwright.llm.shingle_join import one_per_group, shingle_groups
from cartwright.operators.components import components
from corpus_pipeline import keep_known_languages
from pyspark.sql import functions as F

DOCS = "doc_id bigint, text string, lang string, source string, id string, n bigint"


def frame(spark, texts, langs=None):
    rows = [(k, t, langs[k] if langs else None, None, "clash", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def edited(words, n, rng):
    words = list(words)
    for k in rng.sample(range(len(words)), n):
        words[k] = f"new{rng.random()}"
    return " ".join(words)


def true_groups(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {k: (len(s), g) for k, (s, g) in enumerate(zip(sets, group, strict=True))}


@pytest.fixture(scope="module")
def near_texts():
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "one two", "ONE two", "one two three", "x" * 3_000_000, "É é É é É"]
    for size in (30, 200, 900):
        base = [f"w{rng.randrange(400)}" for _ in range(size)]
        texts += [" ".join(base)] * 3 + [edited(base, n, rng) for n in (0, 1, 2, 3, size // 50, size // 45, size // 30, size // 10) for _ in range(3)]
    passage = " ".join(f"p{k}" for k in range(60))
    return texts + [passage + " " + " ".join(f"t{k}x{j}" for j in range(90)) for k in range(30)]


def test_shingle_groups_match_brute_force(spark, near_texts):
    got = {r[0]: (r[1], r[2]) for r in shingle_groups(frame(spark, near_texts)).collect()}
    assert got == true_groups(near_texts)


def test_one_row_stands_for_each_group(spark, near_texts):
    docs = frame(spark, near_texts)
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r[0] for r in kept.select("doc_id").collect()} == {g for _, g in true_groups(near_texts).values()}


def test_empty_tables_give_empty_results(spark):
    none = frame(spark, []).limit(0)
    assert shingle_groups(none).count() == 0
    assert pack_documents(none, jobs.tokenizer_file("byte_bpe_50k.json").read_text()).count() == 0
    assert cross_entropy_difference(none, none).count() == 0
    assert fit_languages(none) is None and fit_quality(none, spark.createDataFrame([], "doc_id bigint, quality int")) is None


def test_every_pair_of_a_large_key_meets_once(spark):
    keys = spark.range(50).select("id", F.lit(7).alias("key")).union(spark.createDataFrame([(99, 8)], "id bigint, key int"))
    met = {}
    for r in cells(keys, most=8).collect():
        met.setdefault(r["cell"], []).append((r["id"], r["side"], r["cross"]))
    pairs = [tuple(sorted((a[0], b[0]))) for m in met.values() for i, a in enumerate(m) for b in m[:i] if not a[2] or a[1] != b[1]]
    assert sorted(pairs) == [(a, b) for a in range(50) for b in range(a + 1, 50)]
    assert max(map(len, met.values())) < 50


def test_components_of_paths_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(200, 200)]
    got = {r[0]: r[1] for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {k: 1 for k in range(2, 41)} | {k: 100 for k in range(101, 160)}


def test_packing_plan_fills_gaps_without_overlap():
    rng = random.Random(3)
    sizes = [rng.choice([rng.randrange(1, 65), 64, 22, 21]) for _ in range(3000)]
    counts = {s: sizes.count(s) for s in set(sizes)}
    places = {}
    rows = packing_plan(counts, 64)
    for k, (length, rank, each, first, offset) in enumerate(rows):
        until = rows[k + 1][1] if k + 1 < len(rows) and rows[k + 1][0] == length else counts[length]
        for nth in range(until - rank):
            places.setdefault(first + nth // each, []).append((offset + nth % each * length, length))
    assert sum(map(len, places.values())) == len(sizes)
    for held in places.values():
        held.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(held, held[1:], strict=False)) and held[0][0] == 0 and sum(held[-1]) <= 64
    gaps = []
    for size in sorted(sizes, reverse=True):  # plain best fit, one piece at a time
        tightest = min((g for g in gaps if g >= size), default=None)
        if tightest is not None:
            gaps.remove(tightest)
        gaps.append((tightest or 64) - size)
    assert len(places) <= 1.005 * len(gaps)


def test_packed_documents_hold_their_tokens(spark):
    from tokenizers import Tokenizer

    content = jobs.tokenizer_file("byte_bpe_50k.json").read_text()
    texts = [None, "", "a b", "<|endoftext|> é ퟿", "word " * 5000, " " * 70_000 + "end", "^" * 200_000, *["same text"] * 40]
    rows = pack_documents(frame(spark, texts), content).orderBy("doc_id", "piece").collect()
    slow = Tokenizer.from_str(content)
    for k, text in enumerate(texts):
        ids = np.array([*slow.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = [r for r in rows if r["doc_id"] == k]
        assert sum(r["length"] for r in own) == len(ids) and all(r["length"] == 2048 for r in own[1:])
        assert all(zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) == r["ids_crc32"] for r in own)


def test_pieces_match_the_library_and_decode_exactly(spark, sf001):
    from sentencepiece import SentencePieceProcessor

    model = jobs.tokenizer_file("piece_bpe_32k.model").read_bytes()
    texts = [r[0] for r in jobs.table(spark, sf001, "documents").select("text").limit(150).collect()]
    texts += [None, "", "  two  spaces ", "line\nfeed", "日本語の文 \U0001f600", "ab" * 30_000, "a" * 999]
    docs = frame(spark, texts)
    encoded = encode_pieces(docs, model)
    got = {r["doc_id"]: (r["ids"], r["exact"]) for r in encoded.collect()}
    library = SentencePieceProcessor(model_proto=model)
    assert got == {k: (library.encode(t or ""), True) for k, t in enumerate(texts)}
    assert {r[0]: r[1] for r in decode_pieces(encoded, model).collect()} == {k: t or "" for k, t in enumerate(texts)}


def test_words_are_searched_once_whatever_punctuation_follows():
    from sentencepiece import SentencePieceProcessor

    model = jobs.tokenizer_file("piece_bpe_32k.model").read_bytes()
    pieces, library, rng = Pieces.load(model), SentencePieceProcessor(model_proto=model), random.Random(4)
    words, marks = ["stone", "Übermut", "река"], [".", ",", "!!", "***", '").']
    for text in (word + mark for word in words for mark in marks):
        assert pieces.encode(text).tolist() == library.encode(text)
    assert len(pieces.known) == len(words) + len(marks)
    names = [name.replace("▁", " ") for name in pieces.table] + ["\n", "7", "\U0001f600"]
    for text in ("".join(rng.choices(names, k=30)) for _ in range(300)):  # made up: pieces in any order
        assert pieces.encode(text).tolist() == library.encode(text)


def test_ids_outside_the_vocabulary_read_like_the_unknown_one(spark):
    model = jobs.tokenizer_file("piece_bpe_32k.model").read_bytes()
    word = Pieces.load(model).encode("word").tolist()
    rows = [(1, word), (2, [*word, None, -5, 10**9]), (3, [*word, 0, 0, 0]), (4, []), (5, None)]
    got = dict(decode_pieces(spark.createDataFrame(rows, "doc_id bigint, ids array<int>"), model).collect())
    assert got[1] == "word" and got[2] == got[3] != "word" and got[4] == "" and got[5] is None
    assert encode_pieces(frame(spark, []), model).count() == 0


def test_unigram_pieces_take_the_best_sum_and_commit_early():
    names = [("", 0.0), ("a", -3.0), ("b", -3.1), ("ab", -4.0), ("ba", -4.2), ("aba", -5.5), ("bb", -7.0)]
    pieces, rng = Pieces(names, {}, 0, merges=False), random.Random(1)
    for size in (1, 5, 40, 300):
        text = "".join(rng.choice("ab") for _ in range(size))
        best = [0.0] + [-1e9] * size
        for end in range(1, size + 1):
            best[end] = max(best[end - len(p)] + s for p, s in names if p and text[:end].endswith(p))
        ids = pieces.search(text)
        assert "".join(names[k][0] for k in ids) == text and sum(names[k][1] for k in ids) == pytest.approx(best[size])
    assert pieces.search("a?b") == [1, 0, 2]


def test_likeness_prefers_the_examples_topic(spark):
    rng = random.Random(2)
    topic = lambda name: " ".join(f"{name}{int(rng.triangular(0, 40, 0))}" for _ in range(120))
    texts = [topic("sea") for _ in range(60)] + [topic("law") for _ in range(60)] + [None, "", "sea1"]
    docs = frame(spark, texts)
    got = {r["doc_id"]: r for r in cross_entropy_difference(docs, docs.where("doc_id < 30").union(docs.where("doc_id < 3"))).collect()}
    assert len(got) == len(texts) and got[120]["difference"] is None and got[121]["n_words"] == 0
    assert max(got[k]["difference"] for k in range(60)) < min(got[k]["difference"] for k in range(60, 120))


def test_losses_match_direct_counts(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices("abcdefgh", range(1, 9), k=rng.randrange(1, 30))) for _ in range(25)] + ["a", "only here here", None]
    docs, chosen = frame(spark, texts), set(range(0, 25, 3))
    words = [(t or "").split() for t in texts]
    everywhere = Counter(w for own in words for w in own)

    def model(members):
        single = Counter(w for k in members for w in words[k])
        pairs = Counter(p for k in members for p in zip(words[k], words[k][1:], strict=False))
        counted = single.total()

        def chance(word, before=None):
            share = everywhere[word] / everywhere.total()
            alone = 0.1 * share + 0.9 * single[word] / counted if counted else share
            return alone if before is None else (pairs[before, word] + 2 * alone) / (single[before] + 2)

        ends = Counter(words[k][-1] for k in members if words[k])
        return chance, lambda word: ends[word] / (single[word] + 2)

    for members in (chosen, set()):
        examples = docs.where(F.col("doc_id").isin(*members)) if members else docs.limit(0)
        got = {r["doc_id"]: r for r in cross_entropy_difference(docs, examples).collect()}
        for k, own in enumerate(words):
            if not own:
                assert got[k]["difference"] is None
                continue
            losses = []
            for counted in (members - {k}, set(range(len(texts))) - {k}):
                chance, ends = model(counted)
                assert sum(map(chance, everywhere)) == pytest.approx(1)
                assert sum(chance(w, "a") for w in everywhere) + ends("a") == pytest.approx(1)
                losses.append(-sum(math.log(chance(w, before)) for before, w in zip([None, *own], own, strict=False)) / len(own))
            assert (got[k]["target_loss"], got[k]["background_loss"]) == pytest.approx(losses)
            assert got[k]["difference"] == pytest.approx(losses[0] - losses[1], abs=1e-9)


def test_likeness_of_long_texts_and_missing_ids(spark):
    rows = [(None, "sea wind"), (None, "sea wind"), (None, None), (1, "sea salt " * 300_000), (2, "law court"), (2, "law court")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = cross_entropy_difference(docs, docs.where("doc_id = 1 OR doc_id IS NULL")).collect()
    assert sorted(r["n_words"] for r in got) == [0, 2, 2, 2, 2, 600_000]
    assert all(math.isfinite(r["difference"]) for r in got if r["n_words"])
    assert cross_entropy_difference(docs.limit(0), docs).count() == 0


def test_languages_on_held_out_texts(spark, sf001, odd):
    docs = jobs.table(spark, sf001, "documents")
    model = fit_languages(docs.where(~held_out()))
    assert sorted(len(v) for v in model.languages.values()) == [2, 2]
    found = identify_languages(docs, model).join(docs.select("doc_id", "lang"), "doc_id").where(held_out())
    right, total = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 200 and right > 0.97
    strange = identify_languages(frame(spark, [None, "", "123 !?", "the and of " * 400_000]), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in strange] == [UNKNOWN] * 3 + ["en"] and all(0 <= r["score"] <= 1 for r in strange)
    assert jobs.document_languages(spark, odd).count() == jobs.table(spark, odd, "documents").count()


def test_each_pair_of_related_languages_has_its_own_classifier(spark):
    rng = random.Random(4)
    letters = {"da": "abcdef", "no": "defghi", "sv": "ghijkl", "fr": "uvwxyz"}
    langs = [k for k in letters for _ in range(30)]
    model = fit_languages(frame(spark, [" ".join("".join(rng.choices(letters[k], k=4)) for _ in range(30)) for k in langs], langs))
    assert model.languages["Germanic"] == ("da", "no", "sv")
    for k, (a, b) in enumerate([("da", "no"), ("da", "sv"), ("no", "sv")]):
        odds = [margins(letter_features(" ".join(letters[n] * 3)), model.language_weights["Germanic"][k]) for n in (a, b)]
        assert odds[0] > 0 > odds[1]
    assert [model.predict(letter_features(" ".join(v * 3)))[0] for v in letters.values()] == list(letters)


def test_documents_with_letters_stay_where_none_names_its_language(spark):
    docs = frame(spark, ["some words", "слова", None, "", "12 !?"])
    assert sorted(r["doc_id"] for r in keep_known_languages(spark, docs, "").collect()) == [0, 1]


def test_quality_on_labels_not_learned_from(spark, sf001, odd):
    docs, labels = (jobs.table(spark, sf001, t) for t in ("documents", "labels"))
    unseen = F.pmod(F.col("doc_id"), F.lit(3)) == 0
    model = fit_quality(docs, labels.where(~unseen))
    rows = score_quality(docs, model).join(labels.where(unseen).select("doc_id", F.col("quality").alias("label")), "doc_id").toPandas()
    good, bad = rows[rows["label"] == 1], rows[rows["label"] == 0]
    assert len(bad) > 10 and good["kept"].mean() > 0.97 and bad["kept"].mean() < 0.3
    assert jobs.document_quality(spark, odd).where("quality IS NULL").count() == 0
    assert score_quality(frame(spark, ["a", None]), None).where("kept AND quality IS NULL").count() == 2


def test_quality_is_taught_by_every_unlabelled_document(spark):
    """Advert words of a kind that no label covers are learned, though few documents of thousands hold them."""
    rng = random.Random(8)
    some = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    ids = [r[0] for r in spark.range(4000).orderBy(F.xxhash64("id")).collect()]
    kinds = ["good"] * 60 + ["bad"] * 60 + ["good"] * 3760 + ["new"] * 120
    letters = {"good": "abcdefg", "bad": "hijklmn", "new": "opqrstu"}
    rows = [(i, some(letters[k]), "en", "site" if k == "good" else "adverts") for i, k in zip(ids, kinds, strict=True)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    model = fit_quality(docs, spark.createDataFrame([(i, int(k == "good")) for i, k in zip(ids[:120], kinds, strict=False)], "doc_id bigint, quality int"))
    new, unseen = (np.mean([margins(text_view(some(a)), model.text) for _ in range(20)]) for a in (letters["new"], "vwxyz"))
    assert new < unseen - 1


def test_tokenizer_folder_can_be_given():
    assert jobs.tokenizer_file("x", "/some/folder").as_posix() == "/some/folder/x" and os.environ["TOKENIZER_DIR"]
