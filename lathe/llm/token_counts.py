"""Tokens of each section of a document, from one encoding of the whole text.

Encoding sections one by one would count other tokens than the model sees, as a
token may span a boundary.  So the whole text is encoded, every token keeps its
place in it, and the places are joined to the sections' intervals.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the byte-level vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Who gets a token that spans a boundary: the section of its first byte, of its
#: last byte, or the one that holds most of it (the first of equals).
RULES = ("first", "last", "most")


@lru_cache(maxsize=1)
def _encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer, and the bytes that each of its tokens stands for."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def attribute(ends: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """The section of each token, given where tokens and sections end."""
    starts = np.concatenate([[0], ends[:-1]])
    first = np.searchsorted(section_ends, starts, "right")
    if rule == "first":
        return first
    last = np.searchsorted(section_ends, ends - 1, "right")
    if rule == "last":
        return last
    best = first.copy()
    for i in np.flatnonzero(first != last):
        edges = [starts[i], *section_ends[first[i] : last[i]], ends[i]]
        best[i] += int(np.argmax(np.diff(edges)))
    return best


def count_section_tokens(docs: DataFrame, rule: str = "most", ranks_path: str | None = None) -> DataFrame:
    """``doc_id``, ``section``, ``n_bytes`` and ``n_tokens`` for every line of every text.

    Sections are lines, numbered from 0, each with the line break that ends it;
    their tokens add up to those of the whole text.  Equal rows each give their
    own lines.  A NULL or empty text has one section without tokens.

    ``ranks_path`` names a vocabulary in tiktoken's format that every executor can
    read; by default it is ``byte_bpe_50k.tiktoken`` in the folder that each
    executor's TOKENIZER_DIR names.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = _encoding(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
        for batch in batches:
            owners, sections, n_bytes, n_tokens = [], [], [], []
            for row, text in enumerate(batch["text"]):
                text = text.as_py() or ""
                data = np.frombuffer(text.encode(), np.uint8)
                section_ends = np.flatnonzero(data == ord("\n")) + 1
                if not len(section_ends) or section_ends[-1] < len(data):
                    section_ends = np.append(section_ends, len(data))
                ends = np.cumsum(sizes[encoding.encode_ordinary(text)]) if text else np.zeros(0, np.int64)
                held = attribute(ends, section_ends, rule) if text else ends
                owners.append(np.full(len(section_ends), row))
                sections.append(np.arange(len(section_ends)))
                n_bytes.append(np.diff(section_ends, prepend=0))
                n_tokens.append(np.bincount(held, minlength=len(section_ends)))
            if owners:
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(pa.array(np.concatenate(owners))),
                        *[pa.array(np.concatenate(c)) for c in (sections, n_bytes, n_tokens)],
                    ],
                    ["doc_id", "section", "n_bytes", "n_tokens"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, section long, n_bytes long, n_tokens long"
    )
