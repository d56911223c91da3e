"""A small edge-case dataset with nulls, duplicates, ties, extreme values and unusual file names.

All people, phone numbers and malformed files are synthetic test data.
"""

import json
import random
from datetime import date, timedelta

from tests.support import HEADER, DEFAULT_SALE, csv_file, csv_line, utc_datetime
from tillbook import schemas

LEAST_ID, GREATEST_ID = -(2**63), 2**63 - 1
CUSTOMER_IDS = [*range(1, 13), LEAST_ID, GREATEST_ID]
STORE_IDS = [10, 20, -3]
SELLER_IDS = [100, 101, 102, 103, 104, 105, 106, 107]
PRODUCTS = [
    "tea",
    "Tea",
    "tea ",
    "",
    'rice, "long"',
    "é",
    "e\u0301",
    "Ａ",
    "\U0001f600",
    "a\nb",
]
EXTRA_COLUMN_VALUES = [None, "", " CASH ", "x, uPi,card", "cash\n", "\tcard", "cards"]
EXTRA_COLUMN_VALUES += ["a\r\nb", '""', "\\N", " "]
LOAD_TIMES = [
    "1969-12-31 23:59:59.5",
    "2023-12-31 23:59:59.999999",
    "2024-01-01 00:00",
    "2024-02-02 23:59:59",
    "2024-02-03 00:00",
    "2024-07-01 00:00:00.5",
    "2024-07-01 00:00:00.75",
    "2024-12-01 00:00",
    "2025-04-01 00:00",
]

EDGE_CASE_CSV_LINES = [
    csv_line(),
    csv_line(),
    ",,,,,,,",
    '"","","","","","","",""',
    csv_line(customer_id="007", price="1.005", total_cost="-1.005", quantity="-0"),
    csv_line(
        customer_id=GREATEST_ID, quantity=-(2**31), total_cost="9999999999999999.994"
    ),
    csv_line(product_name='"rice, ""long"""', sales_date="0001-01-01"),
    csv_line(product_name='"back\\"', sales_date="1582-10-10", customer_id=2),
    csv_line(
        product_name=" a\u2028b\x85c\x0cd ",
        sales_date="2024-02-29",
        sales_person_id=101,
    ),
    csv_line(product_name="$1\\n", store_id='"20"', sales_date=""),
    *[
        csv_line(customer_id=text)
        for text in (2**63, "+1", " 1", "1.0", "١", "-", "1\u2028")
    ],
    *[csv_line(quantity=text) for text in (2**31, "two", "1e1")],
    *[
        csv_line(price=text)
        for text in ("1.", ".5", "NaN", "9999999999999999.995", "1" * 50)
    ],
    *[
        csv_line(sales_date=text)
        for text in ("2023-02-29", "0000-01-01", "2024-1-5", "2024-01")
    ],
    csv_line(store_id="x", total_cost="y"),
    csv_line() + ",",
    csv_line()[:12],
    "\x0c",
    HEADER,
]


def json_line(**overrides: object) -> str:
    sale = {name: DEFAULT_SALE[name] for name in schemas.DELIVERED_SALE_SCHEMA.names}
    return json.dumps({**sale, **overrides})


JSON_LINES = [
    json_line(),
    f" {json_line()}\t",
    json_line(**dict.fromkeys(schemas.DELIVERED_SALE_SCHEMA.names)),
    json_line(product_name="", price=1.005, total_cost=-0.005),
    json_line(z="last", B="first", empty="", number=7, nested={"a": "b"}, é="accent"),
    json_line(note=None),
    json_line(Customer_Id="miscased"),
    *[json_line(customer_id=value) for value in ("1", 1.0, 2**63, True, [1])],
    *[json_line(price=value) for value in ("5", 10**16, {})],
    *[json_line(sales_date=value) for value in ("", "2024-02-30", 20240115)],
    json_line(product_name=5),
    json_line(quantity=2**31),
    json_line().replace("store_id", "Store_Id"),
    json_line().replace('"', "'"),
    json_line()[:-1],
    *[
        json_line() + suffix
        for suffix in ("x", json_line(), f",{json_line()}", "]", '],"k":[]}')
    ],
    f"[{json_line()}]",
    "null",
    "{}",
]

FILES = {
    "sales_data/": "",
    "sales_data/odd.csv": csv_file(*EDGE_CASE_CSV_LINES),
    "sales_data/odd.json": "\ufeff" + "\r\n \r\n".join(JSON_LINES),
    "sales_data/empty.json": "",
    "sales_data/a.csv": "customer_id,note\n1,x\n",
    "sales_data/data.csv": csv_file(csv_line(sales_person_id=101)),
    "sales_data/x/data.csv": csv_file(csv_line(sales_person_id=101)),
    "sales_data/x/_SUCCESS": "",
    "sales_data/_hidden/.dot.csv": f"\ufeff \t\r\n\r{HEADER}\r{csv_line()}\r\t\r{csv_line()}",
    "sales_data/w=1/[a]{b}*?:100% it's 茶+.csv": csv_file(csv_line(store_id=20)),
    "sales_data/a/b/c/d/deep%20name.csv": f"n.1,{HEADER},n.2\n007,{csv_line()},\n,{csv_line()},\n",
    "sales_data/reversed.csv": "\n".join(
        ",".join(f'"{field}"' for field in line.split(",")[::-1])
        for line in (HEADER, csv_line())
    ),
    "sales_data/types.csv": f'{HEADER},"big, name",\n{csv_line()},{2**63},2024-01-01\n',
    "sales_data/header_only.csv": HEADER,
    "sales_data/blank.csv": "\ufeff \n\t",
    "sales_data/zero.csv": "",
    "sales_data/twice.csv": f"{HEADER},Éa,éA,price\n",
    "sales_data/padded.csv": HEADER.replace(",", ", "),
    "sales_data/upper.CSV": csv_file(csv_line()),
    "sales_data/packed.csv.gz": csv_file(csv_line()),
    "sales_data_error/a.csv": "an older object",
    "sales_data_processed/old.csv": csv_file(csv_line()),
    "elsewhere.csv": csv_file(csv_line()),
}


def tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all seven tables, keyed by table name."""
    rng = random.Random(seed)

    def generate_rows(count: int, **column_values: list) -> list[dict]:
        """Generate rows by sampling each column independently, with a 1/12 chance of null."""
        return [
            {
                col: rng.choice(values)
                for col, values in column_values.items()
                if rng.randrange(12)
            }
            for _ in range(count)
        ]

    def generate_keyed_rows(
        key_column: str, keys: list, **column_values: list
    ) -> list[dict]:
        return [
            {**generate_rows(1, **column_values)[0], key_column: key} for key in keys
        ]

    dates = [date(2023, 1, 2) + timedelta(weeks=week) for week in range(0, 104, 4)]
    dates += [date(2024, 1, 31), date(2024, 3, 1), date(2024, 4, 1), date(2024, 12, 31)]
    dates += [date(1, 1, 1), date(9999, 11, 30)]
    amounts = [0, 0.5, -0.5, 10, 10, 1000, 5000, -99_999_999.99, "9999999999999999.99"]
    paths = [*FILES, "sales_data/gone.csv", "data.csv"]

    sales = generate_rows(
        700,
        customer_id=[1] * 7 + CUSTOMER_IDS[:-4] + CUSTOMER_IDS[-2:] + [999],
        store_id=[10, 10, *STORE_IDS, 99],
        product_name=PRODUCTS,
        sales_date=dates,
        sales_person_id=[*SELLER_IDS, 999],
        price=[0, -1, 4, 5, 5, 7.25],
        quantity=[1, 2, 3, 4, 5, 0, -1, 2**31 - 1],
        total_cost=amounts[:-2] * 8 + amounts,
        additional_column=EXTRA_COLUMN_VALUES,
    )
    for day in dates[:8]:
        basket = rng.sample(PRODUCTS, 8)
        sales += [
            {**DEFAULT_SALE, "sales_date": day, "product_name": name} for name in basket
        ]
    for sale in sales:
        sale.update(
            source_file=rng.choice(paths[1:9]), loaded_at=rng.choice(LOAD_TIMES)
        )
    sales += sales[:40]
    bad_load = {
        "source_file": "sales_data/faulty.csv",
        "loaded_at": "2024-11-30 23:59:59.5",
    }
    sales += [{**sale, **bad_load} for sale in sales[:30]]
    sales.append(
        {
            **DEFAULT_SALE,
            **bad_load,
            "sales_date": "2022-05-01",
            "loaded_at": "2024-10-31",
        }
    )

    ledger = generate_keyed_rows(
        "id",
        rng.sample(range(-50, 400), 150),
        file_name=["a.csv", "it's.csv"],
        file_location=paths[:6] + paths[8:],
        created_date=LOAD_TIMES[:4],
        status=["A", "A", "A", "I", "I", "I", "i", ""],
    )
    for event in ledger:
        if "created_date" in event and rng.randrange(6):
            duration = timedelta(
                seconds=rng.choice([-1, 0, 0.75, 60, 3600, 3600.25, 90_000])
            )
            event["updated_date"] = utc_datetime(event["created_date"]) + duration

    names = [
        "Ada",
        "",
        " Vale",
        "vale ",
        "VALE",
        "Ünal",
        "ünal",
        "\U0001f600" * 49,
        "n" * 51,
    ]
    addresses = [
        "1 Elm Row",
        " 1 ELM ROW",
        '"Oak"\nHouse',
        " ",
        "r" * 200,
        "r" * 200 + " ",
    ]
    phones = [
        "555-0100",
        "(555) 0100",
        "555 0101",
        "0000000",
        "555010",
        "",
        "5" * 20 + "1",
    ]
    team = generate_keyed_rows(
        "id",
        SELLER_IDS,
        first_name=names,
        last_name=names,
        address=addresses,
        joining_date=dates,
    )
    for member, manager_id in zip(
        team, [100, 100, 103, 104, 102, 104, 999, None], strict=True
    ):
        member["manager_id"] = manager_id
    return {
        "landing_files": [
            {
                "path": path,
                "content": content,
                "modified_at": rng.choice(LOAD_TIMES[-3:]),
            }
            for path, content in FILES.items()
        ],
        "sales_history": sales,
        "file_ledger": ledger,
        "dim_customer": generate_keyed_rows(
            "customer_id",
            CUSTOMER_IDS,
            first_name=names,
            last_name=names[2:5] * 2 + names,
            address=addresses[:2] * 2 + addresses,
            pincode=["007", "007 "],
            phone_number=phones,
            customer_joining_date=dates[:5],
        ),
        "dim_store": generate_keyed_rows(
            "id", [*STORE_IDS, 30, 40], address=addresses, store_opening_date=dates
        ),
        "dim_sales_team": team,
        "dim_product": generate_keyed_rows(
            "id",
            list(range(14)),
            name=PRODUCTS,
            current_price=[0, 5, 99_999_999.99],
            old_price=[4, 6],
            updated_date=LOAD_TIMES,
            expiry_date=dates,
        ),
    }
