"""Builders for small input tables. All names, texts and malformed payloads are synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tagtide import schemas
from tagtide.schemas import TableSpec

SPECS = {
    spec.name: spec for spec in vars(schemas).values() if isinstance(spec, TableSpec)
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float32()),
}

# An id that cannot be represented exactly as a double.
HUGE_ID = 2**53 + 1

BAD_PAYLOADS = [
    None,
    "",
    "   ",
    "null",
    "<html>Bad gateway</html>",
    '{"error_id":429,"has_more":true}',
    '{"items":null,"has_more":true}',
    '{"items":{},"has_more":true}',
    '{"items":"[]"}',
    '{"Items":[]}',
    '[{"items":[]}]',
    '{"items":[{"question_id":1}',
    '{"items":[],"has_more":false',
    '{"items":[],"has_more":tru}',
    '{"items":[]} trailing',
    '{"items":[]}}',
    '{"items":[]}]',
    '{"items":[]},{"items":[]}',
    '{"items":[]}{"items":[]}',
    '{"items":[]}],"x":[1',
    '{"items":[]},{}],"x":[1',
    "{'items':[]}",
    '{"items":[{"other":[1 2]}]}',
]

EDGE_CASE_TEXTS = [
    None,
    "",
    "with that this",
    "<p>Installing <b>Add-Ins</b> fails</p><p>again</p>",
    '<SCRIPT a=1>var t="</p>";</ScRiPt >hello <style>x{}</style\n>world <scripts>kept</scripts>',
    "<script>never closed <!-- nor > this, a < b, <1> and <é>",
    "&amp;lt;b&amp;gt; &lt;i&gt;kept&lt;/i&gt; one&nbsp;word &copy; it&#39;s &quot;fine&quot;",
    "Error 0x800A03EC, 0x800a03ec. 0x800A03ECF 0x8<b>00A03ED</b> a.0x800A03EE in 2019",
    "only in capitals: 0X800A03EF",
    "Office.js js Outlook.MailItem width=100 read/write a--b snake_case ____ yyyy Application",
    "café cafe\N{COMBINING ACUTE ACCENT}teria GRÖSSE ОШИБКА 读取失败 𐐀𐐁𐐂 𐐀𐐁𐐂𐐃 ａｂｃｄ 🙂",
    ".".join(["a"] * 20_000) + " " + "long " * 5_000 + "lastword",
]


def day(day_number: int) -> date:
    return date(2024, 1, 1) + timedelta(days=day_number - 1)


def page(items: list[dict], has_more: bool | None = False) -> str:
    return json.dumps(
        {"items": items} | ({} if has_more is None else {"has_more": has_more})
    )


def to_arrow(table_name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in SPECS[table_name].ddl.split(", "))
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write every input table as Parquet. Omitted tables are empty and missing fields are null."""
    folder.mkdir(exist_ok=True)
    for name in SPECS:
        pq.write_table(
            to_arrow(name, rows_by_table.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def single_column_rows(column: str, values) -> list[dict]:
    return [{column: value} for value in values]


def fetches(*pages: tuple, first_id: int = 1) -> list[dict]:
    """Build page rows from (crawl id, tag, day number, page number, payload), oldest first."""
    return [
        {
            "fetch_id": fetch_id,
            "crawl_id": crawl_id,
            "queried_tag": tag,
            "snapshot_date": day(day_number),
            "page_no": page_no,
            "fetched_at": datetime(2024, 1, 30, 22, tzinfo=UTC)
            + timedelta(minutes=7 * fetch_id),
            "payload": payload,
        }
        for fetch_id, (crawl_id, tag, day_number, page_no, payload) in enumerate(
            pages, first_id
        )
    ]


def question_text_rows(
    titles: list[str | None], tag: str = "tag", first_id: int = 1, year: int = 2020
):
    created_at = datetime(year, 6, 1, tzinfo=UTC)
    return [
        {
            "question_id": n,
            "tag": tag,
            "created_at": created_at,
            "title": title,
            "body": title,
        }
        for n, title in enumerate(titles, first_id)
    ]


def edge_case_rows() -> dict[str, list[dict]]:
    """Generate rows from small sets of edge-case values to force duplicates, ties, gaps and nulls."""
    rng = random.Random(7)
    pick = rng.choice
    tags = [
        "office-js",
        "Office-JS",
        "outlook-addin",
        "c# é+*~",
        "",
        "ａ",
        "𐐀",
        "unwatched",
    ]
    names = [
        None,
        "",
        "ann",
        "Ann",
        "bo ",
        "Staff One",
        "Staff One ",
        "xACMEx",
        "acme fan",
        "𐐀",
    ]
    ids = [-5, *range(1, 14), HUGE_ID]
    epochs = [
        None,
        -1,
        0,
        86_399,
        1_590_969_600,
        1_591_000_000,
        1_700_000_000,
        -62_135_596_800,
    ]
    epochs += [-62_135_596_801, 253_402_300_799, 253_402_300_800, 2**63 - 1, -(2**63)]

    def make_snapshots(make_row) -> list[dict]:
        rows = [
            make_row() | {"queried_tag": tag, "snapshot_date": day(day_number)}
            for tag in tags
            for day_number in (1, 2, 3, 8, 9, 10)
            if tag == "office-js" or rng.random() < 0.8
            for _ in range(pick([1, 2, 12, 30]))
        ]
        return rows + rng.sample(rows, 40)

    def make_question() -> dict:
        dates = [
            None,
            date(1500, 3, 1),
            date(2022, 1, 2),
            date(2022, 12, 31),
            date(2023, 1, 2),
        ]
        return {
            "question_id": pick(ids),
            "title": pick([None, "", "same title", "same title", "ａｂｃｄ", "𐐀𐐁𐐂𐐃"]),
            "view_count": pick([None, 0, 0, 3, 5, 5, 80, 2**40]),
            "creation_date": pick(dates),
            "last_edit_date": pick(dates),
            "last_activity_date": pick(dates),
        }

    def make_answer() -> dict:
        return {
            "post_id": pick(ids),
            "question_id": pick(ids),
            "item_type": "answer",
            "creation_date": pick(epochs),
            "owner_user_id": pick([None, *ids, 100, 101]),
            "owner_display_name": pick(names),
        }

    def drop_random_fields(item: dict) -> dict:
        return {key: value for key, value in item.items() if rng.random() < 0.85}

    def make_question_item() -> dict:
        date_fields = ("creation_date", "last_edit_date", "last_activity_date")
        extras = {
            "closed": pick([{}, None, "yes", {"by": {"votes": 3, "Votes": 1.0}}]),
            "closed.by.votes": 4,
            "tags": pick([[], [{"a": 1, "𐐀": 2, "ａ": 3}, {"A": "x"}]]),
            "": {"𐐀": 1, "ａ": 2.5, "a`: b": "x"},
        }
        return drop_random_fields(
            make_question() | {name: pick(epochs) for name in date_fields} | extras
        )

    def make_excerpt_item() -> dict:
        owner = drop_random_fields({"user_id": pick(ids), "display_name": pick(names)})
        return drop_random_fields(
            {
                "item_type": pick(["answer", "answer", "question", "Answer"]),
                "post_id": pick([None, *ids]),
                "question_id": pick(ids),
                "creation_date": pick(epochs),
                "owner": pick([None, owner, owner]),
                "boost": pick([1, 2, 2.5]),
                "accepted": pick([True, False]),
            }
        )

    def make_landed_pages(make_item) -> list[dict]:
        def make_payload(has_more) -> str:
            return page([make_item() for _ in range(pick([0, 2, 5]))], has_more)

        crawl_ids = count(1)
        pages = [
            (next(crawl_ids), "office-js", 11, 1, payload) for payload in BAD_PAYLOADS
        ]
        for _ in range(45):
            crawl_key = (pick([0, next(crawl_ids)]), pick(tags), pick([4, 10, 10]))
            for page_no in (1, 1, 2, 2, 3, 4, pick([-1, 0, 7, 2**31 - 1])):
                if rng.random() < 0.8:
                    payloads = [
                        make_payload(True),
                        make_payload(True),
                        make_payload(False),
                        make_payload(pick([None, 1, "true"])),
                    ]
                    pages.append(
                        (*crawl_key, page_no, pick([*payloads, pick(BAD_PAYLOADS)]))
                    )
        rows = fetches(*pages)
        return rows + rng.sample(rows, 25)

    def make_top_tag_response(fetch_id: int) -> dict:
        items = [
            drop_random_fields(
                {"tag_name": pick(tags), "answer_score": pick([None, 1, HUGE_ID])}
            )
            for _ in range(pick([0, 3, 3]))
        ]
        return {
            "fetch_id": fetch_id,
            "user_id": pick(ids),
            "fetched_at": datetime(1969, 12, 31, 20, tzinfo=UTC)
            + timedelta(minutes=11 * fetch_id),
            "payload": pick([page(items), pick(BAD_PAYLOADS)]),
        }

    def make_title() -> str:
        words = [f"word{letter}" for letter in "abcdefghijklmn"] + [
            "ａｂｃｄ",
            "𐐀𐐁𐐂𐐃",
            "with",
        ]
        return " ".join(rng.choices(words, k=pick([1, 2, 3, 4, 6])))

    corpus = [
        row
        | {"tag": pick(tags[:3]), "body": pick([*EDGE_CASE_TEXTS[:-1], row["title"]])}
        for row in question_text_rows(
            [*EDGE_CASE_TEXTS, *(make_title() for _ in range(150))]
        )
    ]
    title_snapshots = [
        {"question_id": row["question_id"] + 1000, "title": row["title"]}
        | {"queried_tag": "outlook-addin", "snapshot_date": day(day_number)}
        for row in corpus
        for day_number in (3, 8)
        if rng.random() < 0.6
    ]
    vectors = [[rng.gauss(n % 3, 1) for _ in range(64)] for n in range(60)]
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        *([x] + [1.0] * 63 for x in (None, float("nan"), float("inf"))),
    ]
    top_tag_responses = [make_top_tag_response(fetch_id) for fetch_id in range(1, 50)]
    return {
        "questions": make_snapshots(make_question) + title_snapshots,
        "answers": make_snapshots(make_answer),
        "question_pages": make_landed_pages(make_question_item),
        "excerpt_pages": make_landed_pages(make_excerpt_item),
        "top_tag_responses": top_tag_responses + top_tag_responses[:9],
        "user_tag_scores": [
            {
                "user_id": pick(ids),
                "tag_name": pick(tags),
                "answer_score": pick([None, -2, 0, 4]),
            }
            for _ in range(70)
        ],
        "question_texts": corpus,
        "title_exports": [
            {"export_id": 1, "csv_text": "doc_id,title"},
            {
                "export_id": 3,
                "csv_text": "doc_id,title\n"
                + "".join(f"{n % 50},{make_title()}\n" for n in range(120)),
            },
            {
                "export_id": -2,
                "csv_text": 'doc_id,title\r\n1,"a\r\nb"\r\n\r\n2, x \r\n"3",same',
            },
            {
                "export_id": HUGE_ID,
                "csv_text": 'doc_id,title\n\n4,\n5,""\n6\n7,a,b\n7,a,\n+8,x\n 9,x\n,x\n007,same\n'
                '9223372036854775808,x\n9223372036854775807,"""q"", C:\\dir\\"\n1,same\n1,same\n'
                '10,"two\n\nbreaks"\ndoc_id,title\n11,#null\n',
            },
        ],
        "embeddings": [
            {"vec_id": n, "embedding": vector, "label": pick([None, -1, 0, 1, 2])}
            for n, vector in enumerate(
                [*invalid_vectors, [0.0] * 64, vectors[0], *vectors]
            )
        ],
        "watchlist": single_column_rows("tag", [*tags[:-1], "office-js", "never-seen"]),
        "staff_roster": single_column_rows(
            "display_name", ["Staff One", "Staff One", "Staff Two"]
        ),
        "stop_words": single_column_rows("word", ["with", "that", "this"]),
        "top_tag_replies": [
            make_top_tag_response(n) | {"reply_id": -n, "user_id": pick([*ids, 100])}
            for n in range(40)
        ],
    }
