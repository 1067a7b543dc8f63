"""Small source tables for tests. All people, phone numbers and malformed values are synthetic."""

import random
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rewardlens.sources.schemas import REFERRALS, SPECS

Rows = Sequence[Mapping[str, object]]

STATUS_ROWS = [
    {"id": "1", "description": "Menunggu"},
    {"id": "2", "description": "Berhasil"},
    {"id": "3", "description": "Tidak Berhasil"},
]


def create_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Create a raw source table. Missing values are null, and log IDs default to the row number."""
    spec = SPECS[table_name]
    fields = [
        (column, pa.int64() if data_type == "bigint" else pa.string())
        for column, data_type in spec.columns.items()
    ]
    records = [
        {"id": row_number} | dict(row) if spec.is_log else row
        for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def write_tables(output_dir: Path, **tables: Rows) -> str:
    """Write every source table to ``output_dir`` as Parquet; omitted tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SPECS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def csv_line(values: Sequence[str | None]) -> str:
    """Format values as one line in the CSV dialect of the source exports."""

    def format_field(value: str | None) -> str:
        if value and any(char in value for char in ',"\n'):
            return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
        return value or ""

    return ",".join(map(format_field, values))


def write_csv_tables(output_dir: Path, **tables: Rows) -> str:
    """Write the seven exports to ``output_dir``, one CSV file each; omitted tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SPECS.keys() - {"referral_feed"}:
        table = create_arrow_table(name, tables.get(name, []))
        values = [
            [None if value is None else str(value) for value in row.values()]
            for row in table.to_pylist()
        ]
        lines = map(csv_line, [table.column_names, *values])
        (output_dir / f"{name}.csv").write_text(
            "\n".join(lines) + "\n", encoding="utf-8"
        )
    return str(output_dir)


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Build boundary cases that are rare in random data: bursts, self-referrals, earned rewards."""
    day_times = ["01 10:00:00"] * 2 + [
        "01 10:20:00",
        "01 10:40:00",
        "01 11:00:00",
        "01 11:00:01",
    ]
    burst_rows = [
        {
            "referral_id": f"b{index}",
            "referrer_id": "hasty",
            "referral_at": f"2024-05-{day_time}",
        }
        for index, day_time in enumerate(day_times + ["02 10:20:00"] * 5)
    ]
    burst_rows[0] |= {"referee_id": "hasty "}
    burst_rows[1] |= {"referee_id": "alias", "referee_phone": "(0098) 1"}
    tables = defaultdict(list, user_referrals=burst_rows)
    tables["user_logs"].append({"id": 1, "user_id": "hasty", "phone_number": "00981"})

    # Pairs of (membership expiry date, refund date).
    boundary_dates = [("06-02", "05-02"), ("07-01", "05-03"), ("07-02", "05-04")]
    for row_id, (expiry_date, refund_date) in enumerate(boundary_dates, 2):
        key = f"earned{row_id}"
        referral = dict.fromkeys(["referral_id", "referrer_id", "transaction_id"], key)
        reward = {"user_referral_status_id": "2", "referral_reward_id": "1"}
        member = {
            "user_id": key,
            "membership_expired_date": f"2024-{expiry_date}",
            "is_deleted": "f",
        }
        grant = {
            "user_referral_id": key,
            "created_at": "2024-05-03",
            "is_reward_granted": "t",
        }
        payment = {"transaction_type": "NEW", "timezone_transaction": "Asia/Jakarta"}
        tables["user_referrals"].append(
            referral | reward | {"referral_at": "2024-05-01"}
        )
        tables["user_logs"].append(member | {"id": row_id})
        tables["user_referral_logs"].append(grant | {"id": row_id})
        tables["paid_transactions"] += [
            payment
            | {
                "transaction_id": key,
                "transaction_status": status,
                "transaction_at": timestamp,
            }
            for status, timestamp in (
                ("PAID", "2024-05-03"),
                ("REFUNDED", f"2024-{refund_date}"),
            )
        ]
    return tables


class MessyTableGenerator:
    """Generate tables with low-cardinality keys and timestamps, ties, duplicates and dirty data."""

    _MOMENTS = (
        "2023-05-31T16:30:00",
        "2024-02-29T16:00:00",
        "2024-04-30T22:00:00",
        "2024-05-04T00:00:00",
    )
    _STEPS = (
        0,
        1,
        1_800,
        1_801,
        3_600,
        3_601,
        5_400,
        7_200,
        86_400,
        259_200,
        259_201,
        2_592_000,
    )
    _NAMES = (
        "Ana",
        "ana",
        "Anna",
        "An  a",
        "An a",
        "Bna",
        "naA",
        "A",
        "B",
        "Añа",
        "A😀a",
        "A😁a",
        "\tAna",
    )
    _AWKWARD_NAMES = (
        'Li, "Bo"',
        "back\\slash",
        "end,\\",
        "Ana ",
        "#1",
        "x" * 300,
        "x" * 299 + "y",
    )
    _FLAGS = ("TRUE", "true", "y", "1", "FALSE", "f", "No", "0", "\tt", "maybe")

    def __init__(self, seed: int, size: int = 240):
        self.random, self.size = random.Random(seed), size

    def tables(self) -> dict[str, Rows]:
        edge_cases = build_edge_case_tables()
        return {
            name: [*rows, *edge_cases[name]]
            for name, rows in self.random_tables().items()
        }

    def random_tables(self) -> dict[str, Rows]:
        size, pick = self.size, self.pick
        return {
            "user_referrals": self.with_copies([self.referral() for _ in range(size)]),
            "user_referral_logs": self.log(
                3 * size,
                lambda: {
                    "user_referral_id": self.key("r", size // 2),
                    "created_at": self.time(),
                    "is_reward_granted": pick(*self._FLAGS),
                },
            ),
            "user_logs": self.log(size // 2, self.member),
            "lead_log": self.log(
                size,
                lambda: {
                    "lead_id": self.key("p", size // 3),
                    "source_category": pick("Online", "Offline", "online"),
                    "created_at": self.time(),
                },
            ),
            "paid_transactions": self.with_copies(
                [self.payment() for _ in range(size // 2)]
            ),
            "user_referral_statuses": [
                *STATUS_ROWS,
                {"id": "02", "description": "Berhasil "},
                {"id": "4", "description": "berhasil"},
                {"id": "5", "description": "Berhasil"},
                {"id": "5", "description": "Menunggu"},
                {"id": None, "description": "Berhasil"},
                {"id": "6", "description": "null"},
            ],
            "referral_rewards": [
                {"id": key, "reward_value": value}
                for key, value in [
                    ("1", "14 days"),
                    ("1", "14 days"),
                    ("2", "2.5  days free"),
                    ("2", " +7 days"),
                    ("3", "0 days"),
                    ("4", "1 day"),
                    ("5", "-7 days"),
                    ("6", "2147483647 days"),
                    ("7", None),
                    (None, "3 days"),
                ]
            ],
            "referral_feed": [
                {
                    "file_name": f"delivery {file_index}.csv",
                    "line_no": line_no,
                    "line_text": line,
                }
                for file_index in range(4)
                for line_no, line in enumerate(
                    [
                        ",".join(REFERRALS.columns),
                        *[self.feed_line() for _ in range(size // 8)],
                    ],
                    1,
                )
            ],
        }

    def pick(self, *values: str) -> str | None:
        """Return a random value, occasionally padded with spaces or replaced by a null-like one."""
        value = self.random.choice(values)
        draw = self.random.random()
        if draw < 0.06:
            return self.random.choice([None, "", "  ", "null", " null ", "NULL"])
        return f" {value} " if draw < 0.1 else value

    def key(self, prefix: str, cardinality: int) -> str | None:
        """Return one of ``cardinality`` keys, skewed so that the first is a hot key."""
        return self.pick(
            f"{prefix}{0 if self.random.random() < 0.15 else self.random.randrange(cardinality)}"
        )

    def time(self) -> str | None:
        timestamp = datetime.fromisoformat(self.random.choice(self._MOMENTS))
        timestamp += timedelta(seconds=self.random.choice(self._STEPS))
        variants = [
            *[f"{timestamp:%Y-%m-%dT%H:%M:%S}Z"] * 6,
            f"{timestamp:%Y-%m-%d %H:%M:%S}\t",
            f"{timestamp:%Y-%m-%d %H:%M:%S}.000250",
            f"{timestamp + timedelta(hours=7):%Y-%m-%dT%H:%M:%S}+07:00",
            f"{timestamp - timedelta(hours=3, minutes=30):%Y-%m-%dT%H:%M:%S}.5-03:30",
            f"{timestamp:%Y-%m-%d}",
            self.random.choice(
                ["2024-02-30", "31/05/2024", "today", "0000-00-00 00:00:00"]
            ),
        ]
        return self.pick(*variants)

    def phone(self) -> str | None:
        number = self.random.randrange(self.size)
        return self.pick(
            f"0099{number}", f"0099{number}", f"(00) 99-{number}", f"99{number}", "n/a"
        )

    def referral(self) -> dict:
        return {
            "referral_id": self.key("r", self.size // 2),
            "referral_at": self.time(),
            "updated_at": self.time(),
            "referral_source": self.pick(
                "User Sign Up", "Draft Transaction", "Lead", "Lead", "lead"
            ),
            "referrer_id": self.key("p", self.size // 6),
            "referee_id": self.key("p", self.size // 3),
            "referee_name": self.pick(*self._NAMES, *self._AWKWARD_NAMES),
            "referee_phone": self.phone(),
            "user_referral_status_id": self.pick(
                "1", "2", "2", "02", "3", "4", "5", "6", "9", "x", "2.0"
            ),
            "referral_reward_id": self.pick(
                "1", "1", "+2", "3", "4", "5", "6", "7", "null", "null", "99"
            ),
            "transaction_id": self.key("t", self.size // 2),
        }

    def member(self) -> dict:
        return {
            "user_id": self.key("p", self.size // 5),
            "name": self.pick("Dewi", "Budi"),
            "phone_number": self.phone() if self.random.random() < 0.4 else "00991",
            "homeclub": self.pick("North", "NORTH", "café"),
            "membership_expired_date": self.pick(
                "2025-01-01",
                "2025-01-01 10:00:00",
                "2024-06-01",
                "2024-04-01",
                "9/2/2024",
            ),
            "is_deleted": self.pick(*["FALSE"] * 20, *self._FLAGS),
        }

    def payment(self) -> dict:
        return {
            "transaction_id": self.key("t", self.size // 2),
            "transaction_status": self.pick(
                "PAID", "PAID", "paid", "REFUNDED", "PAID on-HOLD"
            ),
            "transaction_at": self.time(),
            "transaction_location": self.pick("North"),
            "transaction_type": self.pick("NEW", "new", "plan UPGRADE"),
            "timezone_transaction": self.pick(
                "Asia/Jakarta",
                "Asia/Jakarta",
                "Asia/Jayapura",
                "America/New_York",
                "Asia/Nowhere",
                "asia/jakarta",
            ),
        }

    def feed_line(self) -> str:
        line = csv_line(list(self.referral().values()))
        malformed_lines = [
            "",
            "  ",
            line[: len(line) // 2],
            f"{line},extra",
            f'"{line}',
            f'{line}"',
            f'"a"b{line}',
        ]
        return (
            self.random.choice(malformed_lines) if self.random.random() < 0.25 else line
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def log(self, num_rows: int, row_factory) -> list[dict]:
        """Generate a log with duplicates: re-logged rows get new IDs, redelivered rows do not."""
        rows = self.with_copies([row_factory() for _ in range(num_rows)])
        return self.with_copies(
            [{"id": 7 * index} | row for index, row in enumerate(rows)]
        )
