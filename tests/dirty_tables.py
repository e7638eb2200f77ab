"""Generate two test datasets: a small one in which nearly every row is an edge case, and an empty one.

All names, numbers and tokens are synthetic, and the data corruption is deliberate.
"""

from __future__ import annotations

import csv
import hashlib
import io
import json
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from random import Random

from pyspark.sql import SparkSession

from guarded_lake import HEALTH_TABLES
from guarded_lake.sandbox import sample_keyring
from guarded_lake.sources.inputs import INPUT_SCHEMAS
from tests.support import fernet_encrypt, write_parquet

SCHEMAS = {
    **INPUT_SCHEMAS,
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "lineitem": "l_orderkey bigint, l_quantity double, l_shipdate timestamp_ntz",
}

RUN_DATES = [
    "007",
    "2024-01-01",
    "2024-04-01",
    "2024-04-01-bench-5",
    "2025-07-01",
    "z/../x=%41 [1]*",
]
PATIENT_IDS = [f"p{n}" for n in range(70)] + ["P1", " p1", "", "\uffee", "\U0001f600"]
ENCOUNTER_IDS = [f"e{n}" for n in range(260)] + ["E1", ""]
BAD_DATES = [
    "unknown",
    "2024-02-30",
    "14/03/2024",
    "2024-3-1",
    "2024-03-1T",
    " 2024-03-01",
    "2024",
    "",
    "   ",
]
BIRTHDATES = ["1980-05-17"] * 9 + [
    "1980-05-17T00:00:00Z",
    "1983-01-01",
    "1921-12-31",
    "2026-02-01",
    "?",
    "",
]
NUMBERS = [
    "12",
    "7.5",
    "120.25",
    "-3",
    "0",
    "-0.0",
    "007",
    "1e3",
    "NaN",
    "1,240.50",
    "5.",
    ".5",
    "8\n",
    " 9",
    "\u0663",
]
LABELS = [
    "Flu",
    "flu",
    "Flu ",
    "Café",
    "Cafe\u0301",
    'say "hi", twice',
    "two\nlines",
    "a\r\nb",
    "a\\b|c",
    "",
    " ",
]
FIRST_NAMES = [
    "Ann",
    "Anne",
    "ANN",
    " Ann ",
    "Änn",
    "An",
    "A",
    "",
    "Jo\U0001f600",
    "Joe",
    "Marianne",
    "Mari$1",
]
LAST_NAMES = ["Lee", "Leigh", "Le", "Lée", "O'Lee", "", "Lee Lee"]
SSNS = [f"900-11-{n:04d}" for n in range(60)] + [
    "900110001",
    "000-00-0000",
    "000-00-0000",
    "   ",
    "not given",
    "12345",
]
PHONES = [f"555-010-{n:04d}" for n in range(12)] + [
    "(555) 010-0001",
    "555-010-00011",
    "900-11-0002",
    "1",
]
ADDRESSES = [
    "1 Elm Way",
    "1 Elm Way, Apt 2",
    '7 Oak "Rear"',
    "9 Fir\nUnit 1",
    "Elm",
    "10.0.0.1 Net Road",
    "",
]
NOTE_PARTS = [
    *SSNS[:4],
    *SSNS[-6:],
    *PHONES[:2],
    *PHONES[-4:],
    *ADDRESSES,
    "x900-11-0003y",
    "é900-11-0001é",
    "Ann Lee",
    "ANNE LEIGH",
    "1980-05-17",
    "a.b+c@post.example",
    "a@b.c+d@e.f",
    "no@mail",
    "0000 1111 2222 3333 4444",
    "1.2.3.4.5",
    "w" * 30_000,
    "Reports a cough.",
]
ROLES = [
    "clinician",
    "analyst",
    "analyst",
    "billing",
    "pharmacist",
    "suspended",
    "guest",
    "Clinician",
    "",
    "rôle",
    "7",
]
TABLES = ["patients"] * 3 + [
    "encounters",
    "medications",
    "invoices",
    "*",
    "../raw/patients",
    "Patients",
]
KNOWN_TEXTS = [None, "", "9.*-", "11-000", "Leigh", "Leigh", "(555", "r\nU"]
COLUMNS = [
    "ssn",
    "ssn",
    "patient",
    "zip",
    "run_date",
    "SSN",
    "birth_year",
    "",
    "ssn,zip",
]
GRANTS = [
    ("clinician", True, ["*"]),
    ("analyst", False, ["*"]),
    ("billing", False, ["encounters", "encounters", "invoices", None]),
    ("pharmacist", True, ["patients", "medications"]),
    ("suspended", True, []),
]


def large_csv_blocks() -> list[dict]:
    """Return one CSV file split into 7-byte blocks, in reverse order."""
    content = (
        "\ufeff\r\nSTART,PATIENT,PAYER,ENCOUNTER,CODE,INSTRUCTIONS\r\n"
        '2024-01-01,p1,A,e1,10,"take\r\nwith ""food"", \\"\n'
        '2024-01-01,p1,B,e1,10,"take\r\nwith ""food"", \\"\n\n'
        '"",p2,\u00e9\U0001f600,e2,20,2" strip\r\n'
        'short,p3\n,p4,A,,30,"x\n,p5,A,e5,30,y\n"\n,p6,A,e6,40,"\r",surplus'
    ).encode()
    offsets = reversed(range(0, len(content), 7))
    return [
        {"block_no": offset - 50, "block_bytes": content[offset : offset + 7]}
        for offset in offsets
    ]


def write_empty_tables(output_dir: Path) -> str:
    for name, schema in SCHEMAS.items():
        write_parquet(output_dir / f"{name}.parquet", [], schema)
    return str(output_dir)


def write_dirty_tables(spark: SparkSession, output_dir: Path, seed: int = 1) -> str:
    generator = _DirtyDataGenerator(seed)
    row_counts = dict(
        patients=220,
        encounters=500,
        conditions=700,
        medications=400,
        observations=700,
        procedures=200,
    )
    tables = {
        f"raw_{table}": generator.raw_rows(table, num_rows)
        for table, num_rows in row_counts.items()
    }
    tables |= {
        "sealed_patients": generator.sealed_patients(spark),
        "bundle_files": generator.bundle_files(),
        "large_csv_blocks": large_csv_blocks(),
        "access_requests": generator.requests(),
        "audit_lines": generator.audit_lines(),
        "role_grants": [
            dict(zip(("role_name", "can_view_phi", "allowed_tables"), grant))
            for grant in GRANTS
        ],
        "known_values": [{"known_text": text} for text in KNOWN_TEXTS],
        **generator.trade_tables(),
    }
    for name, rows in tables.items():
        write_parquet(output_dir / f"{name}.parquet", rows, SCHEMAS[name])
    return str(output_dir)


class _DirtyDataGenerator(Random):
    def maybe(self, value, null_rate: float = 0.06):
        return None if self.random() < null_rate else value

    def moment(self) -> str:
        if self.random() < 0.12:
            return self.choice(BAD_DATES)
        base_date = self.choice(
            [
                date(2022, 12, 10),
                date(2024, 1, 30),
                date(2025, 1, 29),
                date(2025, 11, 25),
            ]
        )
        day = base_date + timedelta(
            self.choice([0, 0, 1, 2, 5, 29, 30, 31, 32, 60, 61])
        )
        return f"{day}{self.choice(['', 'T09:30:00Z', 'T23:59:59Z', ' 01:00:00'])}"

    def cell(self, table: str, column: str) -> str:
        if column.endswith("_at") or column == "deathdate":
            return self.moment()
        if column == "obs_value" and self.random() < 0.4:
            return self.choice([" ", ", ", ""]).join(
                self.choices(NOTE_PARTS, k=self.randint(1, 5))
            )
        values_by_column = {
            "id": PATIENT_IDS if table == "patients" else ENCOUNTER_IDS,
            "patient": PATIENT_IDS + ["p1"] * 35 + ["stranger"],
            "encounter": ENCOUNTER_IDS + ["e1"] * 60 + ["nowhere"] * 5,
            "birthdate": BIRTHDATES,
            "ssn": SSNS,
            "drivers": [f"D{n}" for n in range(150)]
            + ["  ", "", "900-11-0001", "900110001"] * 4,
            "first_name": FIRST_NAMES,
            "last_name": LAST_NAMES,
            "gender": ["F", "F", "F", "M", "f"],
            "address": ADDRESSES,
            "zip": ["12345"] * 4 + ["12345-6789", "12399", "12999", "19999", "7", ""],
            "phone": PHONES,
            "encounter_class": [
                "inpatient",
                "inpatient",
                "INPATIENT",
                "Emergency",
                "wellness",
                "inpatient ",
            ],
            "category": ["note", "note", "Note", "vital-signs"],
            "code": ["V01", "V02", "V02", "v02", "10", "\U0001f600", "\uffee", ""],
            "obs_value": NUMBERS,
            "total_cost": NUMBERS,
        }
        return self.choice(values_by_column.get(column, LABELS))

    def raw_rows(self, table: str, num_rows: int) -> list[dict]:
        columns = HEALTH_TABLES[table].columns
        rows = [
            {column: self.maybe(self.cell(table, column)) for column in columns}
            for _ in range(num_rows)
        ]
        rows = [{**row, "run_date": self.choice(RUN_DATES)} for row in rows]
        for row in self.choices(rows, k=num_rows // 3):
            null_col = self.choice(columns)
            rows += [
                row,
                {**row, "run_date": self.choice(RUN_DATES)},
                {**row, null_col: None},
            ][: self.randint(1, 3)]
        return self.sample(rows, len(rows))

    def sealed_patients(self, spark: SparkSession) -> list[dict]:
        keys = [*sample_keyring().fernet_keys, hashlib.sha256(b"a lost key").digest()]
        policy = HEALTH_TABLES["patients"]
        rows_by_key = {
            (row["id"], row["run_date"]): row for row in self.raw_rows("patients", 120)
        }
        valid_rows = [
            row
            for row in rows_by_key.values()
            if None not in map(row.get, policy.required)
        ]

        def encrypt_or_corrupt(text: str) -> str:
            token = fernet_encrypt(spark, self.choice(keys), text)
            tampered = token[:40] + token[40:].swapcase()
            return self.choice(
                [token] * 5
                + [
                    text,
                    tampered,
                    token[:-1],
                    token[:-8],
                    token[:5],
                    "gAAAA" + "!" * 95,
                ]
            )

        for row in valid_rows:
            row.update(
                {
                    name: encrypt_or_corrupt(row[name])
                    for name in policy.sensitive
                    if row[name] is not None
                }
            )
        return valid_rows

    def csv_file(self, table: str) -> bytes:
        columns = [
            name for name in HEALTH_TABLES[table].columns if self.random() > 0.03
        ]
        columns += self.choice([[], [], [], ["source"], ["source", columns[0]], [""]])
        if self.random() < 0.3:
            self.shuffle(columns)
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=self.choice(["\n", "\r\n"])
        )
        writer.writerow([self.choice([name, name.upper()]) for name in columns])
        for row in self.raw_rows(table, self.choice([0, 3, 9])):
            record = [row.get(name, self.choice("ab")) for name in columns]
            writer.writerow(
                self.choice([record] * 8 + [record[:-1], [*record, ""], [], [" "]])
            )
        content = self.choice(["", "", "", "\ufeff", "\n"]) + buffer.getvalue()
        content = self.choice([content] * 8 + [content.rstrip("\r\n"), ""])
        return content.encode(
            self.choice(["utf-8"] * 10 + ["utf-16", "latin-1"]), errors="replace"
        )

    def manifest(self, files: dict[str, bytes]) -> bytes:
        entries = [
            {
                "filename": name,
                "row_count": len(content.splitlines()) - 1,
                "checksum": hashlib.md5(content).hexdigest(),
            }
            for name, content in files.items()
        ]
        corruptions = [{}] * 6 + [
            {"row_count": 99},
            {"row_count": None},
            {"checksum": "0"},
        ]
        corruptions += [{"filename": "lost.csv"}, {"filename": None}]
        entries = [
            {**entry, **self.choice(corruptions)} for entry in entries + entries[:2]
        ]
        text = json.dumps(
            {"run_date": "x", "files": entries, "skipped_files": ["patients.csv"]},
            indent=1,
        )
        return self.choice(
            [text] * 9
            + [text[:-9], text[:60], text + "}", f"[{text}]", "{}", '{"files": []}']
        ).encode()

    def bundle_files(self) -> list[dict]:
        rows = []
        for site_id in range(-1, 36):
            delivered_tables = (
                table for table in HEALTH_TABLES if self.random() < 0.8 and site_id > 1
            )
            files = {f"{table}.csv": self.csv_file(table) for table in delivered_tables}
            unexpected_content = self.choice([b"a\rb\r", b"\n\n", b"\xff"])
            files[self.choice(["export.log", "Patients.csv", "patients.csv.bak"])] = (
                unexpected_content
            )
            area = "raw" if site_id % 2 else "inbox"
            if area == "raw" and self.random() < 0.9:
                files["_manifest.json"] = self.manifest(files)
            bundle_key = {
                "area": area,
                "site_id": site_id,
                "run_date": self.choice([*RUN_DATES, ".."]),
            }
            rows += [
                {**bundle_key, "filename": name, "file_bytes": content}
                for name, content in files.items()
            ]
        return [{**row, "file_id": file_id} for file_id, row in enumerate(rows)]

    def instant(self) -> datetime:
        offset = timedelta(
            minutes=5 * self.choice([*range(8), *range(8), *range(0, 900, 4)])
        )
        jitter = timedelta(microseconds=self.choice([0, 0, 1, -1]))
        return datetime(2025, 11, 30, 23, 40, tzinfo=timezone.utc) + offset + jitter

    def requests(self) -> list[dict]:
        rows = [
            {
                "request_id": 3 * i,
                "requested_at": self.instant(),
                "caller_id": self.maybe(self.choice([1, 1, 2, 3, -4])),
                "role_name": self.choice(ROLES),
                "table_name": self.choice(TABLES),
                "column_name": self.maybe(self.choice(COLUMNS), 0.25),
            }
            for i in range(1200)
        ]
        for row in rows[::6]:
            row.update(table_name="patients", column_name="ssn")
        return rows + self.choices(rows, k=150)

    def audit_line(self) -> str:
        tz = timezone(timedelta(minutes=self.choice([0, 0, 330, -480])))
        entry = {
            "role": self.choice(ROLES + ["guest"] * 9),
            "table": self.choice(TABLES),
            "columns": self.choices(COLUMNS, k=self.randint(0, 3)),
            "allowed": self.random() < 0.45,
            "timestamp": self.instant().astimezone(tz).isoformat(),
        }
        corruptions = [
            {"role": None},
            {"role": 7},
            {"table": ["patients"]},
            {"columns": "ssn"},
            {"columns": [1]},
        ]
        corruptions += [
            {"allowed": "true"},
            {"timestamp": "2025-12-01T00:00:00"},
            {"timestamp": "2025-02-30T00:00:00Z"},
        ]
        entry |= self.choice([{}] * 40 + [{"note": {"a": 1}}] + corruptions)
        line = json.dumps(entry, ensure_ascii=self.random() < 0.5)
        malformed_lines = [
            "",
            "  ",
            line[:-1],
            line[:30],
            line + line,
            f"[{line}]",
            line.replace('"', "'"),
        ]
        return self.choice([line] * 40 + malformed_lines)

    def audit_lines(self) -> list[dict]:
        line_numbers = {self.choice([n, -n, n << 20, n << 52]) for n in range(1500)}
        return [
            {"line_no": line_no, "line_text": self.audit_line()}
            for line_no in line_numbers
        ]

    def trade_tables(self) -> dict[str, list[dict]]:
        amounts = [0.1, -1e300, 12.5, float("nan"), None]
        timestamps = [
            datetime(2024, 3, 10, 2, 30, 0, 123456),
            datetime(1999, 12, 31),
            None,
        ]
        customers = [
            {
                "c_custkey": key,
                "c_name": self.maybe(self.choice(LABELS), 0.2),
                "c_acctbal": self.choice(amounts),
            }
            for key in range(30)
        ]
        events = [
            {
                "event_id": self.randint(1, 3),
                "ts": self.choice(timestamps),
                "user_id": self.maybe(1, 0.2),
            }
            | {"value": self.choice(amounts), "props": self.maybe("{}", 0.5)}
            for _ in range(90)
        ]
        line_items = [
            {
                "l_orderkey": 1,
                "l_quantity": self.choice(amounts),
                "l_shipdate": self.choice(timestamps),
            }
            for _ in range(40)
        ]
        return {"customer": customers, "events": events, "lineitem": line_items}
