import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from catalogflow.llm.token_counts import MODEL_FILE, Counter, count_tokens, load_merges


@pytest.fixture(scope="module")
def model():
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return load_merges(path), SentencePieceProcessor(model_file=path)


def expected(library, texts):
    return [len(ids) for ids in library.encode(texts, num_threads=1)]


def test_counts_equal_the_library(model):
    merges, library = model
    rng = random.Random(3)
    alphabets = ["ab", "a ", "abc  ", "etaoin shrdlu  ", "0123 a", "▁ a▁", "日本語ab ", "é\n\tß x", "aeiou", "the in er on "]
    texts = ["".join(rng.choice(a) for _ in range(rng.choice([1, 3, 20, 200, 900]))) for a in alphabets for _ in range(150)]
    pieces = [library.id_to_piece(i) for i in range(259, len(library))]
    texts += ["".join(rng.choice(pieces) for _ in range(rng.choice([3, 20, 200]))) for _ in range(400)]
    texts += ["".join(rng.choice(pieces).strip("▁") for _ in range(rng.choice([3, 20, 200]))) for _ in range(400)]
    texts += ["".join(chr(rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x110000)])) for _ in range(30)) for _ in range(200)]
    assert Counter(merges).count(texts).tolist() == expected(library, texts)


def test_long_texts_without_spaces(model):
    merges, library = model
    rng = random.Random(4)
    texts = ["a" * 100_001, "ab" * 50_000, " " * 70_003, "".join(rng.choice("etaoinshr") for _ in range(100_000))]
    assert Counter(merges).count(texts).tolist() == expected(library, texts)


def test_rows(spark, model):
    texts = [None, "", " ", "<s> </s> <unk>", "é", "word " * 4096, "word " * 4095, "word"]
    rows = [(i, t, 5) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in count_tokens(spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, n_tokens int")).collect()}
    sizes = expected(model[1], [t or "" for t in texts])
    assert [(got[i].n_bytes, got[i].n_tokens, got[i].over_limit) for i in range(len(texts))] == [(len((t or "").encode()), n, n > 4096) for t, n in zip(texts, sizes)]
    assert count_tokens(spark.createDataFrame([], "text string")).count() == 0
