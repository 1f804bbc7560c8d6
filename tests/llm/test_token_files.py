"""Token files against the tokenizer's own output on whole texts."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from factorframe.sources.tables import read_table
from llm.token_files import read_token_files, token_files_of_documents, write_token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", "\n\nOf x", "a b\n", "a\nb c ", "\0 \0\0a", " a", "\na", "a\n b", "à b é c\u3000 d\u2009 e 人 f", "I'll (say) it's a_b-c 4.5x", " ", "\n", "a", " a  b   c ", "a\nb\n\n c\t d\t\n e", "x\x1c y\x1c\x1d\n z", "don't 'll  's", "a  b 　c",
       "<|endoftext|> x <|endoftext|>", "日本 語\r\n\r\n!", "!  \n  ?", "\x85 \x85\n\x85", "word " * 5000, "x" * 5000]


def whole_ids(texts):
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    return [[*x.ids, 0] for x in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_report(spark, sf001, odd):
    for folder in (sf001, odd):
        documents = sorted(map(tuple, read_table(spark, folder, "documents").select("doc_id", "text").collect()),
                           key=lambda r: (r[0] is not None, r[0], r[1] or ""))
        start, expected = 0, []
        for (doc_id, _), ids in zip(documents, whole_ids([t for _, t in documents])):
            expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
            start += len(ids)
        found = token_files_of_documents(spark, folder).collect()
        assert sorted(map(tuple, found), key=lambda r: r[1]) == expected


def test_odd_texts_and_single_documents(spark, scratch):
    rows = [(i // 2, text, b"") for i, text in enumerate(ODD)] + [(None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids binary")
    write_token_files(df, f"{scratch}/tokens", FILE)
    found = [np.frombuffer(r.ids, "<u4").tolist() for r in read_token_files(spark, f"{scratch}/tokens").collect()]
    assert sorted(found) == sorted(whole_ids([*ODD, None]))
    one = [np.frombuffer(r.ids, "<u4").tolist() for r in read_token_files(spark, f"{scratch}/tokens", 2).collect()]
    assert sorted(one) == sorted(whole_ids(ODD[4:6]))


def test_empty_table(spark, scratch):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/tokens", FILE)
    assert read_token_files(spark, f"{scratch}/tokens").count() == 0
