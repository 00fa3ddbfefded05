"""Generate small synthetic feeds with many edge-case rows.

Values are drawn from small pools so that ties, duplicates, late updates and
failed lookups are common. Keys are skewed: one hot key per entity holds about a third of the rows.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import quote_plus

import pyarrow as pa
import pyarrow.parquet as pq

from retailflow.sources.schemas import SCHEMAS, parse_column_types

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "date": pa.date32(),
}
_MISSING = object()

# Generated events cluster around these timestamps. The last falls in New York's daylight saving time gap.
_BASE_TIMESTAMPS = [
    datetime(2023, 2, day, 23, 59, 50) for day in (5, 6, 8, 14, 21, 27)
] + [datetime(2023, 3, 12, 2, 30)]
_INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        "2023-02-06",
        "2023-2-6 1:02:03",
        "2023-02-06T10:00:00",
        "2023-02-06 10:00:00\n",
    ),
    *(
        "2023-02-30 10:00:00",
        "0000-00-00 00:00:00",
        "2023-02-06 24:00:00",
        "2100-01-01 00:00:00",
    ),
]
_INVALID_INTEGERS = [
    None,
    _MISSING,
    "",
    "n/a",
    " 7",
    "+7",
    "7.0",
    7.5,
    "9223372036854775808",
    "1e3",
    True,
    "٣",
    "7\n",
    [7],
]
_NAMES = [None, "", "kettle", "Kettle", "kettle ", 'tab\t"quoted"', "墨绿 😀"]
_IP_ADDRESSES = [
    "0.0.0.0",
    "0.0.1.0",
    "0.0.1.44",
    "0.0.1.45",
    "0.1.0.0",
    "000.001.0.5",
    "0.3.0.0",
    "255.255.255.255",
]
_EDGE_CASE_FORM_PREFIXES = [
    "ltype=a&ltype&log=x&log=",
    "xltype=a=b&",
    "p=5%&log=",
    "p=%+1&log=",
    "p=%٣٣&log=",
]
_MALFORMED_MESSAGES = [
    None,
    "",
    "null",
    "[]",
    "7",
    "<html>gone</html>",
    "{'ts': 1}",
    "{}",
]


def write_feed(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows to one Parquet file using the schema of feed ``name``. Omitted columns are null."""
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type])
        for column, data_type in parse_column_types(SCHEMAS[name]).items()
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_feeds(output_dir: Path, feeds: dict[str, list[dict]]) -> str:
    """Write one Parquet file per feed. Feeds missing from ``feeds`` are written as empty tables."""
    for name in SCHEMAS:
        write_feed(output_dir / f"{name}.parquet", name, feeds.get(name, []))
    return str(output_dir)


def make_player_log_line(
    payload: object,
    nickname: str = "Nick",
    form_prefix: str = "enc=0&ltype=watchvideo&log=",
) -> str:
    text = (
        payload if isinstance(payload, str) else json.dumps(payload, ensure_ascii=False)
    )
    return "\t".join(["10.0.0.1", nickname, *"abcdefg", form_prefix + quote_plus(text)])


def to_epoch_ms(timestamp: datetime) -> int:
    return round(timestamp.replace(tzinfo=UTC).timestamp() * 1000)


class _FeedGenerator(random.Random):
    def pick(self, typical_values, odd=(), edge_case_rate: float = 0.15):
        return self.choice(
            odd if odd and self.random() < edge_case_rate else typical_values
        )

    def key(self, num_keys: int, odd=(None, 999)):
        return 1 if self.random() < 1 / 3 else self.pick(range(1, num_keys + 1), odd)

    def moment(self, base_index: int | None = None) -> datetime:
        base_time = (
            self.choice(_BASE_TIMESTAMPS)
            if base_index is None
            else _BASE_TIMESTAMPS[base_index % len(_BASE_TIMESTAMPS)]
        )
        return base_time + timedelta(
            seconds=self.choice([0, 0, 1, 4, 5, 10, 11, 14, 15, 20, 1800, 1810, 3601])
        )

    def arrival(self, base_index: int | None = None) -> datetime:
        delay_days = self.pick([0], [1, 3, 4], 0.1)
        return self.moment(base_index) + timedelta(
            days=delay_days, microseconds=self.choice([0, 0, 1, 999_999])
        )

    def time_text(self, base_index: int | None = None):
        return self.pick([str(self.moment(base_index))], _INVALID_TIMESTAMPS)

    def amount(self):
        return self.pick(
            [0.01, 3.33, 10.0, 19.99, 100.0], [None, 0.0, -5.5, 0.125, 12345678.9]
        )

    def integer(self, value):
        return self.pick([value, value, str(value)], _INVALID_INTEGERS, 0.08)

    def message(self, fields: dict):
        text = json.dumps(
            _drop_missing_fields(fields), ensure_ascii=False, separators=(",", ":")
        )
        malformed = [text[:-1], text + "}", text + " x", f"[{text}]"]
        return self.pick([text], [*_MALFORMED_MESSAGES, *malformed, f" {text}\n"], 0.08)

    def feed(self, count: int, make_row) -> list[dict]:
        """Generate ``count`` messages plus 10% redeliveries, with sequence numbers independent of arrival time."""
        rows = [{"recv_time": self.arrival(), **make_row()} for _ in range(count)]
        rows += [
            {**row, "recv_time": self.arrival()}
            for row in self.sample(rows, count // 10)
        ]
        sequence_numbers = self.sample(range(1, 5_000_000), len(rows))
        return [{**row, "seq": seq} for row, seq in zip(rows, sequence_numbers)]

    def order(self) -> dict:
        order_id = self.key(60, odd=())
        base_index = self.pick([order_id], range(7), 0.1)
        return {
            "id": order_id,
            "recv_time": self.arrival(base_index),
            "province_id": self.key(4),
            "order_status": self.pick(
                ["CREATED", "PAID", "SHIPPED", "CANCELLED", "REFUNDED"], [None, "paid"]
            ),
            "user_id": self.pick(
                [order_id % 14 or 1, order_id % 3 + 1], [None, 999, 2, 3], 0.25
            ),
            **{
                name: self.amount()
                for name in ("final_total_amount", "original_total_amount")
            },
            **{name: self.amount() for name in ("benefit_reduce_amount", "feight_fee")},
            **{
                name: self.time_text(base_index)
                for name in ("expire_time", "create_time", "operate_time")
            },
        }

    def order_line(self) -> dict:
        order_id = self.key(50)
        return {
            "id": self.randint(1, 220),
            "recv_time": self.arrival(order_id),
            "order_id": order_id,
            "sku_id": self.key(12),
            "order_price": self.amount(),
            "sku_num": self.pick([1, 2, 3], [None, 0, -1]),
            "sku_name": self.choice(_NAMES),
            "create_time": self.time_text(order_id),
        }

    def user(self) -> dict:
        birthdays = [
            "2003-02-28",
            "2003-03-01",
            "1992-02-28",
            "1992-02-29",
            "1992-03-01",
            "2030-01-01",
            "0001-01-01",
        ]
        return {
            "id": self.key(11, odd=()),
            "user_level": self.pick(["1"], [None, "", "2"], 0.3),
            "birthday": self.pick(
                birthdays,
                [None, "", "1990-02-30", "1990/01/01", "0000-01-01", "1990-1-1"],
                0.3,
            ),
            "gender": self.pick(["M", "M", "F"], [None, "m", "M ", ""]),
        }

    def sku(self) -> dict:
        foreign_keys = {
            name: self.key(5) for name in ("spu_id", "tm_id", "category3_id")
        }
        string_fields = {
            "price": self.choice(["1.50", "n/a", None]),
            "sku_name": self.choice(_NAMES),
        }
        return {
            "id": self.key(10, odd=()),
            **foreign_keys,
            **string_fields,
            "create_time": self.time_text(),
        }

    def base(self) -> dict:
        return {
            "source_table": self.pick(
                ["base_province", "base_category3", "base_trademark"], ["Base_Province"]
            ),
            "id": self.key(4, odd=(None,)),
            "name": self.choice(_NAMES),
            "region_id": self.key(2),
            "area_code": self.choice(["007", "", None]),
            "category2_id": self.key(2, odd=(None,)),
        }

    def captured_row(self, table: str | None) -> dict:
        row_id = self.key(9, odd=())
        if table not in ("order_info", "order_detail"):
            string_fields = {
                name: self.choice(_NAMES)
                for name in ("name", "tm_name", "spu_name", "sku_name", "user_level")
            }
            dag_id = self.pick(["a", "a", "a:b", "A", 7], [None, "", _MISSING])
            foreign_keys = {
                name: self.integer(row_id + 1) for name in ("tm_id", "spu_id")
            }
            return {
                "id": self.integer(row_id),
                **foreign_keys,
                "dag_id": dag_id,
                **string_fields,
            }
        order_id = row_id if table == "order_info" else self.key(9, odd=())
        amount_columns = ("order_price", "final_total_amount", "original_total_amount")
        return {
            "id": self.integer(row_id),
            **{
                name: self.integer(order_id)
                for name in ("order_id", "user_id", "province_id", "sku_id", "sku_num")
            },
            **{
                name: self.pick([2.5, "2.50", 3, 12345678.9], _INVALID_INTEGERS)
                for name in amount_columns
            },
            **{name: self.choice(_NAMES) for name in ("order_status", "sku_name")},
            **{
                name: self.time_text(order_id)
                for name in ("create_time", "operate_time")
            },
        }

    def captured_table(self):
        dim_tables = [
            "base_province",
            "base_category3",
            "base_trademark",
            "spu_info",
            "sku_info",
            "user_info",
        ]
        return self.pick(
            ["order_info", "order_detail"],
            [*dim_tables, *dim_tables, None, "Order_Info", "straße/1", ""],
            0.35,
        )

    def row_change(self) -> dict:
        database, table = self.pick(
            [("outlet", self.captured_table())], [("airflowpy", "dag")], 0.3
        )
        base_index = self.randrange(2)
        envelope = {
            "database": self.pick([database], [None, "other"], 0.05),
            "table": table,
            "type": self.pick(
                ["insert", "update", "delete", "bootstrap-insert"],
                ["bootstrap-start", None, "INSERT"],
            ),
            "ts": self.pick(
                [self.integer(to_epoch_ms(self.moment(base_index)) // 1000)],
                [-1, 4102444800],
                0.03,
            ),
            "data": self.pick(
                [self.captured_row(table)],
                [None, {}, [], 7, '{"id":1}', _MISSING],
                0.08,
            ),
        }
        return {
            "recv_time": self.arrival(base_index),
            "message": self.message(envelope),
        }

    def statement(self) -> dict:
        table = self.captured_table()
        rows = [
            self.pick([self.captured_row(table)], [None, 7, '{"id":1}', [], {}])
            for _ in range(self.randrange(4))
        ]
        envelope = {
            "data": self.pick([rows], [None, {"id": 1}, "[]"], 0.08),
            "database": self.pick(["outlet"], [None, "other"], 0.05),
            "es": self.integer(
                to_epoch_ms(self.moment(self.randrange(2))) + self.choice([0, 999])
            ),
            "table": table,
            "type": self.pick(
                ["INSERT", "UPDATE", "UPDATE", "DELETE"], ["ALTER", None, "insert"]
            ),
        }
        return {"message": self.message(envelope)}

    def display(self) -> dict:
        return {
            "item": self.integer(self.key(14, odd=())),
            "item_type": self.pick(["sku_id"], ["SKU_ID", None]),
            "display_type": self.pick(["query", "promotion"], [None, ""]),
        }

    def page(self) -> dict:
        page_id = self.pick(
            ["home", "product", "product", "cart", "checkout", "payment"],
            [None, "", "Home"],
        )
        return {"page_id": page_id, "during_time": self.integer(self.randrange(9))}

    def app_message(self) -> dict:
        base_index = self.randrange(7)
        device_id = self.key(25, odd=())
        common = {
            "mid": self.pick(
                [f"mid_{device_id - 1}"],
                [None, "", "MID_1", "mid_1 ", "mid:é", 7, _MISSING],
            ),
            "uid": self.pick(
                [str(device_id), str(device_id), ""],
                [None, str(device_id + 1), "mid_3", "01", 2, _MISSING],
                0.3,
            ),
            **{
                name: self.pick(["x", "y"], [None, "", 1, _MISSING])
                for name in ("ar", "ba", "ch", "md", "os", "vc")
            },
        }
        invalid_displays = [None, 7, '{"item":1,"item_type":"sku_id"}']
        displays = [
            self.pick([self.display()], invalid_displays)
            for _ in range(self.randrange(4))
        ]
        ts = to_epoch_ms(self.moment(base_index)) + self.choice([0, 0, 1])
        launch = {
            "entry": "icon",
            "loading_time": self.integer(self.choice([-1, 0, 900, 900, 1500, 600_001])),
        }
        fields = {
            "common": self.pick([common], [None, "text", [common], _MISSING], 0.05),
            "displays": self.pick(
                [displays], [None, self.display(), "", _MISSING], 0.3
            ),
            "page": self.pick([self.page()], [None, "home", [], _MISSING], 0.2),
            "start": self.pick(
                [_MISSING], [None, "", {}, 0, False, launch, launch], 0.4
            ),
            "ts": self.pick([self.integer(ts)], [-1, 4102444800000], 0.03),
        }
        return {"recv_time": self.arrival(base_index), "message": self.message(fields)}

    def player_request(self):
        event_time = self.moment()
        value = {
            **{
                name: self.pick(["1", "1", "2"], [None, "", 1, _MISSING])
                for name in ("cid", "cosid", "cpid")
            },
            "optype": self.choice(
                ["timing", "a=b&c", "tab\tbreak\r\n", "100%", "墨 +"]
            ),
            "stapos": self.integer(
                self.choice([0, 50_000, 60_000, 61_000, 130_000, 400_000])
            ),
            "wsize": self.integer(self.choice([0, 500, 10_000, 70_000, 2**31])),
            "vdsize": self.integer(self.choice([55_000, 125_000])),
        }
        payload = {
            "uid": self.pick([str(self.key(6, odd=()) - 1)], [None, "", 3, _MISSING]),
            "ts": self.pick(
                [str(event_time), to_epoch_ms(event_time) // 1000],
                [*_INVALID_TIMESTAMPS, to_epoch_ms(event_time)],
                0.1,
            ),
            "ip": self.pick(
                _IP_ADDRESSES,
                [None, "", "::1", "0.0.1.256", "0.0.1", "0.0.1.0\n", "0.0.1.0000"],
            ),
            "os": self.choice(_NAMES),
            "value": self.pick([value], [None, "text", _MISSING], 0.08),
        }
        form_prefix = self.pick(
            ["enc=0&ltype=watch+video&log="], _EDGE_CASE_FORM_PREFIXES
        )
        line = make_player_log_line(
            self.message(payload) or "",
            self.choice(["", "Null", "a\nb\n", "a\\nb\r"]),
            form_prefix,
        )
        variants = [line + "\t\t", "\t" + line, line.partition("\t")[2], line + "&x=1"]
        return self.pick([line], [None, "", "\t" * 9 + " ", *variants])

    def activity_line(self) -> str:
        def make_numeric_field(value: int) -> str:
            return self.pick(
                [str(value)], ["", "x", "1.0", "+1", "2147483648", "-007"], 0.03
            )

        phone = self.choice(
            [
                "",
                "123",
                "10000000001",
                "1000000000123",
                "100-0000-0001",
                "1" * 22 + "x",
                "😀" * 11,
            ]
        )
        uid = self.choice(["u0", "u0", "u1", ""])
        event_key = self.choice(["play_video", "finish_video"])
        event_time = make_numeric_field(
            to_epoch_ms(self.moment()) // self.pick([1000], [1], 0.05)
        )
        member_fields = [
            uid,
            "N",
            "F",
            make_numeric_field(1),
            make_numeric_field(0),
            "os",
            "ch",
            "4G",
            "ip",
            phone,
        ]
        line = "\t".join(
            [
                *member_fields,
                "",
                *map(make_numeric_field, (3, 4, 5)),
                "v1",
                event_key,
                event_time,
            ]
        )
        return self.pick(
            [line], ["", line + "\t", line + "\tx", line.partition("\t")[2]]
        )


def _drop_missing_fields(value):
    if isinstance(value, dict):
        return {
            name: _drop_missing_fields(field_value)
            for name, field_value in value.items()
            if field_value is not _MISSING
        }
    return (
        [_drop_missing_fields(item) for item in value]
        if isinstance(value, list)
        else value
    )


def make_feeds(seed: int) -> dict[str, list[dict]]:
    generator = _FeedGenerator(seed)
    requests = [
        {
            "line_id": i,
            "recv_time": generator.arrival(),
            "line": generator.player_request(),
        }
        for i in range(300)
    ]
    ip_ranges = [
        *(
            (0, 200_000, "wide"),
            (256, 300, "nested"),
            (280, 290, "deeper"),
            (65_530, 65_540, None),
        ),
        *((500, 400, "reversed"), (2**32 - 10, 2**33, "last"), (-5, 0, "below")),
    ]
    return {
        "order_info": generator.feed(200, generator.order),
        "order_detail": generator.feed(320, generator.order_line),
        "user_info": generator.feed(60, generator.user),
        "sku_info": generator.feed(40, generator.sku),
        "spu_info": generator.feed(
            15,
            lambda: {
                "id": generator.key(4, odd=()),
                "spu_name": generator.choice(_NAMES),
            },
        ),
        "base_info": generator.feed(50, generator.base),
        "maxwell_log": generator.feed(400, generator.row_change),
        "canal_log": generator.feed(200, generator.statement),
        "app_log": generator.feed(400, generator.app_message),
        "behavior_log": requests + requests[:2] + generator.choices(requests, k=30),
        "activity_log": [
            {
                "line_no": i,
                "line": generator.activity_line(),
                "file_day": _BASE_TIMESTAMPS[0].date(),
            }
            for i in range(200)
        ],
        "ip_ranges": [
            dict(zip(("ip_start", "ip_end", "region_name"), row)) for row in ip_ranges
        ],
    }
