"""BPE encoding and decoding through a table of distinct words.

Spark splits all texts into words and counts them. Every distinct word that makes up a fixed share of the corpus is encoded once,
and each worker joins the ids back by position. The share bounds the table, whatever the corpus size. A rarer word is
encoded where it first occurs in a worker. For tokenizers that drop white space, a text's ids are its words' ids in order.
Decoding joins every id with the tokenizer's table of pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.quality import words_of
from starmart.llm.tokens import encoder

# A word in the table makes up at least this share of all words, so the table has at most 400,000 words.
LEAST_SHARE = 1 / 400_000
LONGEST_WORD = 64


def word_table(docs: DataFrame, tokenizer: str, text: str = "text") -> dict[bytes, bytes]:
    """Little-endian 32-bit ids of each common word, encoded once by the tasks that counted it."""
    words = words_of(F.coalesce(F.col(text).cast("string"), F.lit("")))
    total = docs.agg(F.sum(F.size(words))).first()[0] or 0
    counts = docs.select(F.explode(words).alias("word")).filter(F.length("word") <= LONGEST_WORD).groupBy("word").count()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = encoder(tokenizer, white_space=False).tokenizer
        for batch in batches:
            found = tokens.encode_batch_fast(batch["word"].tolist(), add_special_tokens=False)
            yield pd.DataFrame({"word": batch["word"], "ids": [np.array(e.ids, "<u4").tobytes() for e in found]})

    common = counts.filter(F.col("count") >= max(2, total * LEAST_SHARE)).select("word")
    rows = common.mapInPandas(encode, "word string, ids binary").collect()
    return {r["word"].encode(): bytes(r["ids"]) for r in rows}


def encode_and_decode(docs: DataFrame, tokenizer: str, text: str = "text", name: str = "encoded") -> DataFrame:
    """Add the token ids of every whole text, and the text they decode to, as a struct ``name``.

    Its fields are ``n_tokens``, ``ids`` (binary, little-endian 32-bit) and ``decoded``. Null and empty texts have no ids and
    decode to an empty text. Rows are handled one by one, so repeated rows stay; a column called ``name`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(word_table(docs, tokenizer, text))

    @F.pandas_udf("n_tokens long, ids binary, decoded string")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        words = encoder(tokenizer, white_space=False)
        words.start_from(shared.value)
        ids = [words.encode(t) for t in texts]
        return pd.DataFrame({"n_tokens": [len(i) // 4 for i in ids], "ids": ids, "decoded": [words.decode(i) for i in ids]})

    return docs.withColumn(name, encoded(F.col(text).cast("string")))
