"""Subword ids against the SentencePiece library and a plain search over all paths."""

import os

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_format

from factorframe.sources.tables import read_table
from llm.subwords import SPACE, SubwordModel, encode_texts, encoded_documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "   ", "a", " a  b   c ", "a\nb\n\n c", "\t\r\x0b\x00", "日本語のテキスト", "👩‍👩‍👧 ok", "ééé",
       "aaaaaaaaaaaaaaaaaaaaaaa", "<s> </s> <unk> <0x0A>", "x" * 5000, "https://a.example/?q=1&r=%20", "１２３ ½"]


@pytest.fixture(scope="module")
def model():
    with open(MODEL, "rb") as file:
        return SubwordModel(file.read())


def test_same_ids_as_the_library(spark, sf001, model):
    texts = ODD + [r[0] or "" for r in read_table(spark, sf001, "documents").select("text").collect()]
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    data = [text.encode() for text in texts]
    ids, starts = model.encode(data)
    for text, own, a, b in zip(texts, library.encode(texts), starts, starts[1:]):
        assert ids[a:b].tolist() == own, text[:60]
    assert model.decode(ids, starts) == data
    signs = f"a{SPACE} b {SPACE}c{SPACE}d"
    assert model.encode([signs.encode()])[0].tolist() == library.encode(signs)


def test_unigram_paths_have_the_best_score():
    rng = np.random.default_rng(5)
    proto = model_format.ModelProto()
    proto.trainer_spec.model_type = 1
    proto.normalizer_spec.add_dummy_prefix = False
    proto.normalizer_spec.remove_extra_whitespaces = False
    pieces = {"<unk>": 0.0} | {"".join(rng.choice(list("abc"), rng.integers(1, 5))): float(rng.normal(-4, 1)) for _ in range(40)}
    for i, (piece, score) in enumerate(pieces.items()):
        proto.pieces.add(piece=piece, score=score, type=1 if i else 2)
    model = SubwordModel(proto.SerializeToString())
    for word in {"".join(rng.choice(list("abc"), 9)) for _ in range(60)}:
        best = [0.0] + [-np.inf] * len(word)
        for end in range(1, len(word) + 1):
            for start in range(end):
                best[end] = max(best[end], best[start] + pieces.get(word[start:end], -np.inf))
        if best[-1] > -np.inf:
            ids, starts = model.encode([word.encode()])
            assert model.decode(ids, starts) == [word.encode()]
            assert np.isclose(sum(list(pieces.values())[i] for i in ids), best[-1])


def test_rows(spark, sf0001):
    df = spark.createDataFrame([(1, None, 1), (1, "a b", 2), (None, f"a{SPACE}b", None)], "doc_id long, text string, ids int")
    rows = encode_texts(df, MODEL).collect()
    assert [(r.n_tokens, r.round_trip) for r in rows] == [(0, True), (2, True), (2, False)]
    assert encode_texts(df.limit(0), MODEL).count() == 0
    assert encoded_documents(spark, sf0001).where("not round_trip").count() == 0
