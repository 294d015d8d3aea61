"""Small test corpora. All texts are synthetic, including the low-quality and malformed ones."""

import random
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from trackmill.sources.tables import table_path

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "vé",
    "ön",
    "bri",
    "do",
    "ex",
    "ña",
    "pu",
    "zor",
    "il",
    "gan",
]
STOP_WORDS = ["the", "of", "and", "a", "to", "in"]

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    *(
        "document",
        "kept",
        "score",
        "counts",
        "count",
        "ids",
        "start",
        "length",
        "serial",
        "bucket",
        "text_hash",
    ),
    *(
        "normalised",
        "spans",
        "n_bytes",
        "n_tokens",
        "digest",
        "component",
        "_file",
        "_page",
        "_salt",
        "odd.name",
    ),
    *(
        "shard",
        "slot",
        "size",
        "place",
        "term",
        "rank",
        "query_id",
        "file",
        "row",
        "bitmap",
        "_metadata",
    ),
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "One  two\tthree\r\nfour ",
    "\n\n leading and trailing \n\n",
    "non breaking  　  \nspaces\u0085 \x1c here",
    "naïve é ́ ΟΔΟΣ İstanbul ẞ 日本語のテキスト 😀😀 𝔘",
    "it's <|endoftext|> 'll 123456 <s> <0x41> ▁ ▁▁x \x00 end",
]


def prose(seed, n_words):
    """Generate sentences of synthetic words, a few per line. Texts from different seeds share no long span."""
    rng, words = random.Random(str(seed)), []
    for index in range(n_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(STOP_WORDS) if rng.random() < 0.25 else word
        words.append(
            word + (".\n" if index % 36 == 35 else ". " if index % 12 == 11 else " ")
        )
    return "".join(words).rstrip()


def junk(seed, n_words):
    """Generate one of four kinds of low-quality text, selected by `seed`."""
    corrupt_line = [
        lambda words: " ".join(word + "###" for word in words),
        lambda words: " ".join(word.upper() + "!!" for word in words),
        lambda words: " | ".join(words),
        lambda words: " ".join([words[0]] * len(words)),
    ][seed % 4]
    return "\n".join(
        corrupt_line(line.split()) for line in prose(seed, n_words).splitlines()
    )


def replace_random_words(text, n_edits, seed):
    """Return `text` with `n_edits` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


@cache
def long_text():
    """Return a text that exceeds the chunk size used within tasks."""
    return prose(-1, 190_000)


def unbroken_text(size):
    """Generate a single word of `size` bytes."""
    return "".join(random.Random(size).choices("acgt", k=size))


def edge_case_rows():
    """Return `(doc_id, text)` rows with nulls, extreme ids, very long texts, duplicate rows and a duplicate id."""
    duplicate_row = (50, prose(50, 80))
    duplicate_text = prose(51, 80)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *(duplicate_row, duplicate_row, (51, duplicate_text), (52, duplicate_text)),
        *((53, prose(53, 70)), (53, prose(54, 90))),
        *((None, prose(55, 60)), (None, None)),
        (20, unbroken_text(150_000)),
        *((-(2**63), prose(56, 60)), (2**63 - 1, long_text())),
    ]


def normalise_null_rows(rows):
    """Drop rows with a null id and replace null texts with empty strings, as the operators do."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def documents(spark, rows, clashing=False):
    """Build a DataFrame from `(doc_id, text)` rows, with null `lang`, `source` and `n_chars` for every third id."""
    rows = list(rows)

    def inject_nulls(values, dtype):
        return pa.array(
            [
                value if (doc_id or 0) % 3 else None
                for value, (doc_id, _) in zip(values, rows)
            ],
            dtype,
        )

    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": inject_nulls(["en"] * len(rows), pa.string()),
        "source": inject_nulls(["web"] * len(rows), pa.string()),
        "n_chars": inject_nulls([len(text or "") for _, text in rows], pa.int64()),
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
        if clashing
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


def labelled_corpus(spark, size=240):
    """Return DataFrames of documents and their `(doc_id, label)` pairs. Every fifth document is low quality."""
    rows = [
        (seed, (prose if seed % 5 else junk)(seed, 60 + seed)) for seed in range(size)
    ]
    labels = [(seed, int(seed % 5 > 0)) for seed in range(size)]
    return documents(spark, rows), spark.createDataFrame(
        labels, "doc_id BIGINT, label INT"
    )


def read_sample_rows(sample_dir, table_name="documents", column="text"):
    """Read `(doc_id, value)` pairs from a sample table."""
    table = pq.read_table(table_path(sample_dir, table_name))
    return list(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def run_corpus_sql(data_dir, module, query_name):
    """Run `<query_name>.sql` from the directory of `module` in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(
            connection.sql(
                Path(module.__file__).with_name(f"{query_name}.sql").read_text()
            )
        )


@cache
def _build_reference_tokenizer(encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    tokenizer.encode_special_tokens = encoder.plain_specials
    return tokenizer


def reference_token_ids(encoder, text):
    """Return the token ids produced by the `tokenizers` library for the full text."""
    return (
        _build_reference_tokenizer(encoder).encode(text, add_special_tokens=False).ids
    )
