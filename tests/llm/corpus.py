"""Synthetic texts and tables for testing the text operators."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Syllables used to generate words in three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi tu re na so vi pe du".split(),
    "bb": "sch ung ei tz au ö pf ich ber keit".split(),
    "cc": "да ни ко ли ст ра во ме жу ты".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "one",
    "Two WORDS",
    "12 345 !!! ...",
    "a a a a a a a",
    "no break   em　wide \x1c sep \x85 next\x0b\x0cend  ",
    "ÉCOLE İstanbul ǅ straße 東京 タワー 🙂👩‍👩‍👧 é",
    "it's they'RE we'll 'd <|endoftext|> nul\x00byte \\ \"quoted\"",
    "́́",
]


def prose(seed, words=80, lang="aa"):
    """Generate deterministic synthetic text with up to 12 words per line."""
    rng = random.Random(f"{seed} {lang}")
    tokens = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    ]
    lines = (" ".join(tokens[start : start + 12]) for start in range(0, words, 12))
    return "\n".join(f"{line.capitalize()}." for line in lines)


def documents(spark, texts, lang="aa", source="site"):
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, text, lang, source) for n, text in enumerate(texts)],
    )


def column_values(df, column):
    """Collect a column's values, ordered by `doc_id`."""
    return [row[column] for row in df.orderBy("doc_id").select(column).collect()]


def in_fold(doc_id, fold, num_folds):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == fold


def make_edge_case_tables():
    """Build tables with nulls in every column, duplicate rows and IDs, and a very long text."""
    languages = list(SYLLABLES)
    docs = [
        (n, prose(n, 70, languages[n % 3]), languages[n % 3], f"s{n % 4}")
        for n in range(90)
    ]
    docs += [(100 + n, text, "aa", "s0") for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs += [
        docs[0],
        docs[0],
        (1, prose(500), None, None),
        (None, prose(501), "aa", "s1"),
    ]
    docs += [
        (200, docs[5][1], None, "s2"),
        (201, prose(502, 60_000), "aa", None),
        (None,) * 4,
    ]
    labels = [(n, n % 2, n // 2 % 2) for n in range(112)] + [
        (3, 1, 1),
        (None, 1, 0),
        (4, None, 7),
    ]
    rng = random.Random(3)
    vectors = [(n * 20, [rng.gauss(0, 1) for _ in range(5)]) for n in range(40)]
    vectors += [(900, None), (1000, [1.0, None, 0, 0, 0]), (1100, [float("nan")] * 5)]
    vectors += [
        (1200, [0, 0, float("-inf"), 0, 0]),
        (1, vectors[0][1]),
        (2, vectors[0][1]),
    ]
    return {"documents": docs, "labels": labels, "embeddings": vectors}


def write_tables(output_dir, documents=(), labels=(), embeddings=()):
    """Write Parquet tables with extra columns that collide with the operators' column names."""
    int64, string = pa.int64(), pa.string()
    tables = {
        "documents": (
            documents,
            {"doc_id": int64, "text": string, "lang": string, "source": string},
        ),
        "labels": (
            labels,
            {"doc_id": int64, "quality": pa.int32(), "toxic": pa.int32()},
        ),
        "embeddings": (
            embeddings,
            {"vec_id": int64, "embedding": pa.list_(pa.float32())},
        ),
    }
    colliding_names = (
        "score Label row count fingerprint component_id minimum n_words kept held_out n_tokens"
        " token_ids lang_pred digest others removal order vector rank cluster_id host a.b"
    )
    for name, (rows, schema) in tables.items():
        columns = {
            c: pa.array([row[n] for row in rows], schema[c])
            for n, c in enumerate(schema)
        }
        extra_columns = {
            c: pa.array(["extra"] * len(rows), string) for c in colliding_names.split()
        }
        pq.write_table(
            pa.table(columns | extra_columns), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
