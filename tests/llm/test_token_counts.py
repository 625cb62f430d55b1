"""Compare token counts with the reference library for each tokenizer file format."""

import base64
import json
import os
import random
from pathlib import Path

import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passes_columns_through,
    create_documents_df,
)
from tests.support import assert_same_rows
from tidyload.llm.token_counts import count_tokens
from tidyload.llm.vocabularies import BYTE_LEVEL_PATTERN, read_vocabulary

TOKENIZER_FILES = [
    *("word_bpe_49k.json", "byte_bpe_50k.json"),
    *("byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model"),
]


def generate_edge_case_texts():
    rng = random.Random(0)
    fragments = [
        *(
            " ",
            " ",
            "  ",
            "\n",
            "\t",
            "\xa0",
            "\x85",
            "\x1c",
            "\u2003",
            "\u3000",
            "\u200b",
        ),
        *(
            "a",
            "aa",
            "the",
            "ING",
            "'s",
            "'LL",
            "!",
            "!!!",
            "1",
            "٣",
            "²",
            "Σ",
            "İ",
            "é",
            "\u0301",
        ),
        *(
            "<|endoftext|>",
            "<|startoftext|>",
            "<|ENDOFTEXT|>",
            "<|",
            "😀",
            "中",
            "한",
            "\u1161",
        ),
        *("<s>", "<unk>", "<0x0A>", "\u2581", " " * 7),
    ]
    texts = ["".join(rng.choices(fragments, k=n % 40)) for n in range(1500)]
    texts += [f"a{' ' * length}b" for length in (*range(70), 100_001)]
    code_points = [
        code_point for code_point in range(0x20000) if not 0xD800 <= code_point < 0xE000
    ]
    return texts + [
        "".join(map(chr, rng.choices(code_points, k=30))) for _ in range(300)
    ]


def encode_with_reference_library(path, texts):
    if path.suffix == ".json":
        return Tokenizer.from_file(str(path)).encode_batch(
            texts, add_special_tokens=False
        )
    if path.suffix == ".model":
        return SentencePieceProcessor(model_file=str(path)).encode(texts)
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        path.stem, pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return list(map(encoding.encode_ordinary, texts))


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_token_counts_match_reference_library(spark, data_root, file):
    documents = spark.read.parquet(
        str(data_root / "sf0.001" / "documents.parquet")
    ).collect()
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_edge_case_texts(),
        *[row.text for row in documents],
    ]
    path = Path(os.environ["TOKENIZER_DIR"], file)
    encodings = encode_with_reference_library(path, [text or "" for text in texts])
    counts_df = count_tokens(create_documents_df(spark, texts), file)
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"), enumerate(map(len, encodings))
    )


def test_rejects_unsupported_tokenizer_option(spark, tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_bytes()
    )
    config["model"]["ignore_merges"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="ignore_merges"):
        count_tokens(create_documents_df(spark, ["a"]), "other.json", str(tmp_path))


def test_rejects_unreachable_ranks_and_unknown_file_formats(tmp_path):
    (tmp_path / "gap.tiktoken").write_bytes(base64.b64encode(b"abc") + b" 256\n")
    with pytest.raises(ValueError, match="lower rank"):
        read_vocabulary(tmp_path / "gap.tiktoken")
    with pytest.raises(ValueError, match="vocab.txt"):
        read_vocabulary(tmp_path / "vocab.txt")


def test_other_columns_pass_through(spark):
    docs_df = create_documents_df(spark, [None, "", ""], [None, 1, 1])
    assert_passes_columns_through(
        lambda df: count_tokens(df, "word_bpe_49k.json"), docs_df, "n_tokens"
    )
