"""Small synthetic test tables with many ties, nulls, duplicates and malformed values.

The data is skewed: one vendor, one invoice number, one purchase order and one file each account
for about a third of their table.
"""

import random
from datetime import date, timedelta

from billsift import schema
from tests.support import csv_line, timestamp_at_hour, payload_of

VENDORS = ["Big Supplies Ltd"] * 5 + [
    "Big Supplies Ltd ",
    "BIG SUPPLIES LTD",
    "Big Suplies Ltd",
    "Café Nord",
    "Cafe\u0301 Nord",
    "\uff3a wide",
    "\U0001f3d7 Crane",
    "",
    " ",
    None,
]
AMOUNTS = [
    "100",
    "100.00",
    "1e2",
    " 0.10 ",
    "+.1",
    "0.3",
    "-45.5",
    "0",
    "2500.005",
    "4999.99",
]
BAD_AMOUNTS = ["1,234.50", "$-3", "(12.00)", "12,50", "NaN", "12d", "1e999", "", None]
EDGE_DATES = [
    "02/28/2023",
    "2/29/2024",
    "02-29-2020",
    "3-1-2021",
    "2/28/2021",
    "01/01/1900",
]
BAD_DATES = [
    "2023-01-02",
    "02/30/2023",
    "01/02-2023",
    "01/02/20",
    "1/2/20201",
    "TBD",
    "",
    None,
]
STATUSES = ["Paid-in-Full"] * 4 + [
    *["Rejected", "Exception", "Open", "Open", "On Hold", "Approved", "Cancelled"],
    *["Partially Paid", "paid-in-full", "", None],
]
TEXTS = [
    'say "now", please',
    "a, projectcode=b",
    "x, pono=y)",
    "null",
    "a\\b",
    "\x1fe\x1fc",
    None,
]


def make_edge_case_tables(seed=7):
    """Generate rows for all five tables, keyed by table name."""
    rng = random.Random(seed)
    invoices = [_random_invoice(rng) for _ in range(500)]
    invoices += rng.choices(invoices, k=40) + [dict.fromkeys(schema.FIELDS)]
    rows_by_number = {
        row[schema.INVOICE_NUMBER]: _to_stored_row(row)
        for row in rng.sample(invoices, 120)
    }
    rows_by_number |= {
        "gone": _to_stored_row(_random_invoice(rng)) | {schema.INVOICE_NUMBER: "gone"}
    }
    store_rows = [row for number, row in rows_by_number.items() if number is not None]
    for row in store_rows[::3]:
        row[rng.choice([schema.STATUS, schema.PO_NUMBER, schema.ACCOUNT])] = "stale"
    return {
        "invoices": invoices,
        "invoice_store": store_rows,
        "invoice_updates": _random_updates(rng),
        "invoice_messages": _random_messages(rng, store_rows),
        "export_lines": _random_export_lines(rng),
    }


def _random_invoice(rng):
    match_status = rng.choice(["Matched"] * 4 + ["Price Variance", None])
    return {
        schema.INVOICE_NUMBER: rng.choice(
            ["N/A"] * 7 + [f"I{rng.randrange(90)}"] * 11 + ["", None]
        ),
        schema.PO_NUMBER: rng.choice(["BLANKET", f"PO{rng.randrange(400)}", None]),
        schema.VENDOR: rng.choice(VENDORS),
        schema.PAYER: rng.choice(["North", "North", "South", None]),
        schema.STATUS: rng.choice(
            ["Rejected"] if match_status == "Price Variance" else STATUSES
        ),
        schema.MATCH_STATUS: match_status,
        schema.DEPARTMENT: rng.choice(["Stores", "Stores", "Labs", None]),
        schema.PROFILE: rng.choice(["Fleet", "Software", None]),
        schema.PROJECT_DESCRIPTION: rng.choice(TEXTS),
        schema.PROJECT_CODE: rng.choice(["P1", "P2", None]),
        schema.ACCOUNT: rng.choice(
            ["07-1-20-0", "7-1-020-0", "07-1-20", "07-1-20-0 ", None]
        ),
        **{name: _random_amount(rng) for name in schema.AMOUNT_FIELDS},
        **{name: _random_date(rng) for name in schema.DATE_FIELDS},
    }


def _random_amount(rng):
    lognormal = [f"{rng.lognormvariate(5, 3):.3f}"]
    return rng.choice(
        rng.choice([AMOUNTS, AMOUNTS, AMOUNTS, lognormal, lognormal, BAD_AMOUNTS])
    )


def _random_date(rng):
    day = date(2024, 12, 31) - timedelta(
        days=rng.choice([0, 7, 15, 30, 31, 90, 91, 365, 366])
    )
    variants = [
        f"{day:%m/%d/%Y}",
        f"{day.month}-{day.day}-{day.year}",
        f" {day:%m/%d/%Y} 09:30",
    ]
    return rng.choice(
        rng.choice([variants, variants, variants, variants, EDGE_DATES, BAD_DATES])
    )


def _to_stored_row(row):
    amounts = {name: row[name] for name in schema.AMOUNT_FIELDS}
    return row | {
        name: None if raw in BAD_AMOUNTS else float(raw)
        for name, raw in amounts.items()
    }


def _random_updates(rng):
    updates = []
    for update_id in range(0, 900, 3):
        changed_hour = 24 * rng.choice(
            [0, 1, 2, 3, 5, 30, 31, 32, 33, 95]
        ) + rng.choice([0, 0, 23.5])
        delay = rng.choice([0, 0, 0, -1, 72, 72.001, 900])
        timestamps = {
            "changed_at": timestamp_at_hour(changed_hour),
            "arrived_at": timestamp_at_hour(changed_hour + delay),
        }
        updates.append({"update_id": update_id} | timestamps | _random_invoice(rng))
    return updates + rng.choices(updates, k=40)


def _random_messages(rng, store_rows):
    messages = []
    for offset in range(240):
        payload = payload_of(rng.choice([_random_invoice(rng), rng.choice(store_rows)]))
        bad_payloads = [
            None,
            "",
            "{}",
            payload[:-9],
            payload + "\n",
            payload.replace(", org=", ", dept="),
        ]
        messages.append(
            {
                "log_offset": offset // 3,
                "partition_id": offset % 3,
                "sent_at": timestamp_at_hour(rng.randrange(12)),
                "message_key": rng.choice(
                    [f"key-{rng.randrange(30)}", "key-again", None]
                ),
                "payload": rng.choice(
                    [payload] * 20 + [payload.replace("P1", "P\n1")] + bad_payloads
                ),
            }
        )
    return messages


def _random_export_lines(rng):
    fields = list(schema.FIELDS)

    def make_export(columns, num_rows):
        header = ",".join(columns)
        lines = [
            csv_line(_random_invoice(rng) | {"note": "n", "": "e"}, columns)
            for _ in range(num_rows)
        ]
        bad_lines = [
            "",
            "  ",
            "\t",
            header,
            "END,3",
            lines[0] + ",more",
            lines[0],
            'I1,"open, on',
        ]
        return [header, *lines, *bad_lines]

    base_export = make_export(fields, 6)
    files = [
        make_export([name.upper() for name in reversed(fields)], 60),
        base_export,
        base_export,
        [base_export[0], *reversed(base_export[1:])],
        ["", " ", "\ufeff" + base_export[0], *base_export[1:]],
        make_export(["Note", *fields[:4], "", *fields[4:], "note"], 6),
        [",".join(f'"{name}"' for name in fields), '"","a\\"",""', *base_export[1:3]],
        make_export([*fields, "ORG"], 2),
        make_export(fields[1:], 2),
        [line.replace(",", ";") for line in base_export],
        [base_export[0]],
        ["", "  "],
    ]
    return [
        {
            "file_id": file_id,
            "line_no": 1 + index * (1 + file_id % 2),
            "line_text": text,
        }
        for file_id, lines in enumerate(files)
        for index, text in enumerate(lines)
    ]
