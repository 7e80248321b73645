"""A small extract that is far dirtier than a real feed. All of it is made up for the tests.

Values come from short lists, so that rows tie, repeat and fall on boundaries all the time. One
event id, one page and one account each hold about a third of the rows.
"""

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa

from sluicebox.plans.schemas import CORRECTION_LOG, WIKI_SNAPSHOT
from tests.events import CLOCK, to_arrow, at, to_epoch, event, iso, write_landing_file

WIKIS = ["aawiki", "aawiki", "aawiki", "bbwiki", "AAWIKI", ""]
TITLES = ["Hot", "Hot", "Hot", "Café", "Café", "\U0001d538", "Ａ", "a\tb", ""]
CATEGORIES = ["Category:A", "Category:B", "Category:Å", "Category:Å"]
USERS = ["Hot", "Hot", "Hot", "José", "José", "~guest", "Bob ", "Cy\x01", ""]

CORRUPT_VALUES = {
    "id": [None, -1],
    "type": [None, "external", "external", "EDIT", "edit "],
    "title": [None, "a\x00b", "\x1f"],
    "user": [None],
    "bot": [None],
    "wiki": [None],
    "timestamp": [
        None,
        0,
        -1,
        to_epoch(CLOCK) + 300,
        to_epoch(CLOCK) + 301,
        10**12,
        2**63 - 1,
        -(2**63),
    ],
    "meta_dt": [
        None,
        "",
        "soon",
        "2024-01-17T05:30:00+05:30",
        "1969-12-31T23:59:59.5Z",
    ],
    "meta_offset": [None, -5, 2**40],
    "meta_topic": [None, ""],
    "length_old": [None, -1, 0],
    "length_new": [None],
    "_event_id": [None, ""],
    "_ingested_at": [None, "never", "2024-01-21 00:00:00", "2024-01-20T00:00:00Z"],
    "_producer_instance": [None],
    "_extra_fields": [
        None,
        "",
        "{}",
        "[]",
        "null",
        '{"minor": tr',
        '{"namespace": "1"} x',
    ],
    "_schema_version": [None],
    "dt": [
        None,
        date(2024, 1, 18),
        date(2024, 1, 31),
        date(1970, 1, 1),
        date(2999, 12, 31),
    ],
    "hour": [None, 25],
    "meta": [None],
    "length": [None],
}


def write_dirty_extract(folder: Path, seed: int = 0, size: int = 900) -> Path:
    """Write all datasets of an extract to ``folder`` and return its path."""
    rng = random.Random(seed)
    choice = rng.choice

    def generate_events(count: int) -> list[dict]:
        events = [_dirty_event(rng, size) for _ in range(count)]
        return events + [_corrupt_row(rng, row) for row in events[::5]] + events[::9]

    corrections = [
        row
        | {"change_seq": 7 * index, "committed_at": at(0, day=choice([5, 20, 20, 25]))}
        for index, row in enumerate(generate_events(size // 6))
    ]
    corrections = [
        row | {"change_op": choice(["insert", "update", "update", "delete", "?"])}
        for row in corrections
    ]
    wiki_records = [
        {
            "wiki_code": choice([*WIKIS, "quiet"]),
            "language_name": choice(["Aa", "unknown", None]),
            "project_type": choice(["news", "data", None]),
            "is_closed": choice([True, False, None]),
            "_snapshot_fetched_at": choice(
                [at(0, day=2), at(0, day=17), at(0, day=24), None]
            ),
        }
        for _ in range(size // 30)
    ]
    write_landing_file(
        folder / "recent_changes.parquet",
        generate_events(size) + _edit_war(size // 100),
    )
    write_landing_file(folder / "replayed_changes.parquet", generate_events(size))
    write_landing_file(
        folder / "drifted_changes.parquet",
        _drifted(rng, to_arrow(generate_events(size // 10))),
    )
    write_landing_file(
        folder / "bronze_corrections.parquet",
        corrections + corrections[::4],
        CORRECTION_LOG,
    )
    write_landing_file(folder / "wiki_reference.parquet", wiki_records, WIKI_SNAPSHOT)
    write_landing_file(
        folder / "wiki_snapshot_lines.parquet", _snapshot_lines(wiki_records[::3])
    )
    return folder


def _dirty_event(rng: random.Random, num_ids: int) -> dict:
    choice = rng.choice
    event_time = at(
        choice([0, 1, 22, 23]),
        choice([0, 15, 30]),
        day=choice([1, 10, 17, 17, 18, 20, 24, 30]),
    )
    event_type = choice(["edit"] * 5 + ["new", "log", "categorize"])
    extra_fields = {
        "namespace": choice([0, 2**31, "0", 1.5, None]),
        "comment": choice(['say "hi"\n', "", 7]),
        "revision": choice([{"old": 1, "new": 2}, {"new": "2"}, []]),
        "log_type": "move",
        "target": choice(TITLES),
        "member": choice([*CATEGORIES, "Page"]),
        "action": choice(["added", "added", "removed"]),
    }
    row = event(
        choice(["hot", f"{rng.randrange(num_ids):x}", f"{rng.randrange(num_ids):x}"]),
        event_time,
        type=event_type,
        title=choice(CATEGORIES if event_type == "categorize" else TITLES),
        user=choice(USERS),
        bot=choice([True, False, False]),
        wiki=choice(WIKIS),
        meta_offset=rng.randrange(num_ids),
        length_old=None if event_type == "new" else choice([100, 120]),
        length_new=choice([100, 120]),
        _ingested_at=iso(
            event_time
            + timedelta(seconds=choice([-9, 0, 5.5, 600, 601, 9000, 400_000]))
        ),
        _producer_instance=choice(["feeder", "other"]),
        _extra_fields=json.dumps(extra_fields),
        _schema_version=choice(["1", "2"]),
    )
    return _corrupt_row(rng, row) if rng.random() < 0.4 else row


def _edit_war(num_edits: int) -> list[dict]:
    editor_overrides = [
        {"user": "Ann"},
        {"user": "Bob", "length_old": 120, "length_new": 100},
    ]
    return [
        event(
            f"war {index}",
            at(index // 2, day=12),
            title="Disputed",
            **editor_overrides[index % 2],
        )
        for index in range(num_edits)
    ]


def _corrupt_row(rng: random.Random, row: dict) -> dict:
    name = rng.choice(list(CORRUPT_VALUES))
    value = rng.choice(CORRUPT_VALUES[name])
    struct, _, field = name.partition("_")
    if struct in ("meta", "length") and field:
        return row | {struct: (row[struct] or {}) | {field: value}}
    return row | {name: value}


def _drifted(rng: random.Random, table: pa.Table) -> pa.Table:
    length_type = pa.struct([("old", pa.int32()), ("new", pa.int32())])
    drifted_values = {
        "id": pa.array([" 12 ", "-3", "abc", "", str(2**63), None]),
        "timestamp": pa.array(["1706616000", "1.5", "2024-01-30", None]),
        "bot": pa.array(["TRUE", " false", "unknown", "1", None]),
        "length": pa.array([{"old": 1, "new": None}, None], length_type),
        "comment": pa.array(['a "b"\n\\', "é", "", None]),
        "namespace": pa.array([0, -1, None], pa.int32()),
        "tags": pa.array([["x", None], [], None]),
    }
    table = table.drop(["id", "timestamp", "bot", "length", "server_url"])
    for name, values in drifted_values.items():
        indices = rng.choices(range(len(values)), k=table.num_rows)
        table = table.append_column(name, values.take(pa.array(indices, pa.int32())))
    return table


def _snapshot_lines(records: list[dict]) -> pa.Table:
    lines = [json.dumps(record, default=iso) for record in records]
    lines += [
        "",
        "[]",
        '{"wiki_code": "cut',
        '{"wiki_code": "new", "is_closed": "true"}',
    ]
    file_names = [f"{index % 2}.json" for index in range(len(lines))]
    return pa.table(
        {"file_name": file_names, "line_no": range(1, len(lines) + 1), "line": lines}
    )
