"""Token ids, counts, files and sequences against the tokenizer libraries and plain versions."""

import os
import random
import zlib

import numpy as np
import pytest

from plushmetrics.llm.common import saved
from plushmetrics.llm.encoding import Encoder
from plushmetrics.llm.packing import pack_documents, packed
from plushmetrics.llm.pieces import PrefixCounts, StreamingViterbi, Vocabulary, encode_pieces, prefix_counts, within_budget
from plushmetrics.llm.token_files import Payload, pack, read_token_files, write_token_files
from plushmetrics.session import new_work_dir

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", " ", "a", "Plain words, with stops. And more.\nNext line", "two  spaces   three\n\n\nlines \t tab", " lead and trail ",
         "<|endoftext|> and </s> <s>", "été ﬁ ① 漢字 🙂 é", "don't x's...", "a" * 3000, "▁mark", "x\x1cy z", "The the " * 3000,
         "ΟΔΟΣ İstanbul ß ẞ ΣΑ", "a\n \nfoo b\n", "x<|endoftext|>y", "ẹ́ क्षि a\u3000b c\x85d 'S 'LL 12３", "ab \nc\t d", " 漢字" * 900]


def docs(spark):
    return spark.createDataFrame([(7 * i - 3, t, -1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library(name):
    encoder = Encoder(os.path.join(FOLDER, name))
    texts = [t or "" for t in TEXTS]
    assert encoder.encode(texts) == encoder.library(texts)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_very_long_runs_equal_the_library(name):
    encoder = Encoder(os.path.join(FOLDER, name))
    texts = ["a" + run * 2_000_000 + "b" for run in (" ", "\n", "x")]
    assert encoder.encode(texts) == encoder.library(texts)


def test_packed_blocks_round_trip():
    rng = np.random.default_rng(1)
    for ids in ([], [5], [2 ** 32 - 1, 0], rng.integers(0, 300, 128), np.where(rng.random(1000) < 0.05, 2 ** 31, rng.integers(0, 50, 1000))):
        ids = np.array(ids, np.uint32)
        stored = Payload(pack(ids))
        assert (stored.read() == ids).all()
        if stored.blocks > 2:
            assert (stored.read(1, 2) == ids[128:256]).all()


def test_token_files(spark):
    path = new_work_dir(spark, "test-files")
    tokenizer = os.path.join(FOLDER, "word_bpe_49k.json")
    write_token_files(docs(spark).repartition(3), path, tokenizer, end_id=2, segment_ids=50)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_files(spark.read.parquet(path)).collect()}
    start, expected = 0, {}
    for i, ids in enumerate(Encoder(tokenizer).library([t or "" for t in TEXTS])):
        ids += np.array([2], "<u4").tobytes()
        expected[7 * i - 3] = (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert found == expected


def test_pieces_equal_the_library(spark):
    import sentencepiece

    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = {7 * i - 3: library.encode(t or "") for i, t in enumerate(TEXTS)}
    coded = {r.doc_id: r for r in encode_pieces(docs(spark), path).collect()}
    assert {i: r.ids for i, r in coded.items()} == expected
    assert all(r.restored for i, r in coded.items() if "▁" not in (TEXTS[(i + 3) // 7] or ""))
    prefixes = saved(prefix_counts(docs(spark), path), "prefixes")
    for budget in (0, 10, 50):
        for r in within_budget(prefixes, budget).collect():
            text = TEXTS[(r.doc_id + 3) // 7] or ""
            assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), len(expected[r.doc_id]), len(expected[r.doc_id]) > budget)
            assert len(library.encode(text[:r.fitting_chars])) <= budget
            assert all(len(library.encode(text[:k])) > budget for k in range(r.fitting_chars + 1, min(len(text), 200) + 1))


def test_words_that_begin_alike_are_searched_once(monkeypatch):
    import sentencepiece

    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    searched, extend = [], StreamingViterbi.extend
    monkeypatch.setattr(StreamingViterbi, "extend", lambda search, chars: searched.append(chars) or extend(search, chars))
    texts = ["interested interesting", "interests interesting\0 interest"]  # made up for the test, one with a NUL
    found = PrefixCounts(Vocabulary.load(path)).steps(texts)
    assert sorted("".join(searched)) == sorted("▁interest" + "ed" + "ing" + "\0" + "s")
    for text, steps in zip(texts, found):
        assert np.cumsum(np.frombuffer(steps, np.int8))[1:].tolist() == [len(library.encode(text[:k])) for k in range(1, len(text) + 1)]


def test_unigram_ids_equal_the_library(spark, tmp_path):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    rng = random.Random(3)  # a made-up vocabulary
    words = {"".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(40)}
    model = sentencepiece_model_pb2.ModelProto()
    for piece, kind in [("<s>", 3), ("<unk>", 2), ("</s>", 3)]:
        model.pieces.add(piece=piece, score=0, type=kind)
    for piece in ["▁", "a", "b", "c", *sorted(words), *("▁" + w for w in sorted(words)[:15])]:
        model.pieces.add(piece=piece, score=-rng.uniform(2, 9) - 3 * (len(piece) == 1), type=1)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    model.trainer_spec.bos_id, model.trainer_spec.unk_id, model.trainer_spec.eos_id = 0, 1, 2
    model.normalizer_spec.name, model.normalizer_spec.remove_extra_whitespaces = "identity", False
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_file=str(path))
    texts = ["".join(rng.choices("abc zé", [9, 9, 9, 4, 1, 1], k=rng.randint(0, 80))) for _ in range(80)] + ["z" * 500 + "ab", "abcab" * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = lambda ids: sum(map(library.get_score, ids))
    for r in encode_pieces(docs, str(path)).collect():
        expected = library.encode(texts[r.doc_id])  # where two ways score the same, either will do
        assert r.ids == expected or len(r.ids) == len(expected) and score(r.ids) == pytest.approx(score(expected), abs=1e-5)
    counts = {r.doc_id: r.n_tokens for r in within_budget(prefix_counts(docs, str(path)), 9).collect()}
    assert counts == {i: len(library.encode(t)) for i, t in enumerate(texts)}


def test_streaming_search_finds_the_best_path():
    rng = random.Random(1)
    scores = {"a": -2.0, "b": -2.5, "ab": -2.7, "ba": -3.1, "aab": -3.9, "bbb": -4.2}  # a made-up vocabulary
    search_over = Vocabulary({p: i for i, p in enumerate(scores)}, scores, None, bpe=False)
    for _ in range(30):
        text = "".join(rng.choices("ab", k=40))
        best = [0.0]
        for end in range(1, 41):
            best.append(max(best[k] + scores[text[k:end]] for k in range(max(0, end - 3), end) if text[k:end] in scores))
        search = StreamingViterbi(search_over)
        ids = [*search.feed(text), *search.finish()]
        assert "".join(list(scores)[i] for i in ids) == text
        assert abs(sum(list(scores.values())[i] for i in ids) - best[-1]) < 1e-9


def test_sequences_hold_every_piece_once(spark):
    rows = pack_documents(docs(spark), os.path.join(FOLDER, "byte_bpe_50k.json"), size=64).collect()
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for place in places.values():
        assert sum(n for _, n in place) <= 64
        assert [at for at, _ in sorted(place)] == [sum(n for _, n in sorted(place)[:k]) for k in range(len(place))]
    ids = Encoder(os.path.join(FOLDER, "byte_bpe_50k.json")).library([t or "" for t in TEXTS])
    for i, data in enumerate(ids):
        data += bytes(4)
        own = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == 7 * i - 3)
        assert [s for _, s, _, _ in own] == [sum(n for _, _, n, _ in own[:k]) for k in range(len(own))]
        assert all(n == 64 for _, _, n, _ in own[1:]) and sum(n for _, _, n, _ in own) == len(data) // 4
        assert all(zlib.crc32(data[4 * s:4 * (s + n)]) == c for _, s, n, c in own)


def test_packing_is_near_the_lower_bound():
    rng = random.Random(2)
    counts = {n: rng.randint(0, 40) for n in range(1, 101)}
    places = packed(dict(counts), 100)
    assert sum(n for _, _, n, _, _ in places) == sum(counts.values())
    # Pieces over half a sequence can't share one, and the others only have the room that these leave.
    bound = max(sum(k for n, k in counts.items() if n > 50)
                + max(0, sum(n * k for n, k in counts.items() if least <= n <= 50)
                      - sum((100 - n) * k for n, k in counts.items() if 50 < n <= 100 - least)) / 100 for least in range(51))
    assert max(s + n for _, _, n, s, _ in places) <= 1.005 * bound + 1
