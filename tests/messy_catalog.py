"""Generate a small random catalog with a high rate of edge cases and dirty data.

All values are synthetic. They are drawn from low-cardinality domains to produce frequent duplicate product codes,
SKU collisions, dangling foreign keys and nulls.
"""

import datetime
import itertools
import random

from shelfwright.fields import FIELDS
from shelfwright.functions.sheets import CSV_MIMETYPE, XLSX_MIMETYPE
from tests.builders import NOON, make_option_link, make_vendor_file
from tests.import_model import parse_row, build_entries, get_unit_slots

PRODUCT_CODES = [
    "A",
    "A1",
    "a",
    "7",
    "007",
    " +7 ",
    "-0",
    " ",
    "é",
    "😀",
    "ﬁ",
    "0" + "9" * 25,
    *(f"P{n}" for n in range(60)),
]
URLS = [
    None,
    "",
    "see website",
    " https://a.example/1",
    "http://b.example",
    *(f"https://a.example/{n}" for n in range(8)),
]
SIZES = [None, "", "S", "s", "M", "08", "8", '1/2"']
TEXTS = [
    "",
    "Glass tube",
    "glass  tube 5 µL",
    "Steel clamp\nkeep dry",
    "ÉTANCHE 30% off",
    "left\\right a_2 (c++)",
    "実験台での作業 😀x",
    "1_000",
    'say "hi", twice',
]
SEARCH_PHRASES = [
    *(
        None,
        "",
        " ",
        "  ",
        "%",
        "_",
        "%_%_",
        "e",
        "GLASS",
        "glass tube",
        "ss t",
        "tube ",
        "gl_ss",
        "clamp%dry",
        "p_k",
    ),
    *(
        "étanche",
        "etanche",
        "30%",
        "\\",
        "t\\r",
        "t\\_",
        "(c++)",
        "c+_)",
        ".",
        "作業",
        "業_😀",
        "😀_",
        "tube%glass",
        "a_2",
    ),
]
CELL_VALUES = {
    "product_code": PRODUCT_CODES,
    "name": TEXTS,
    "description": TEXTS,
    "image_url": URLS[1:],
    "vendor_name": ["", "Acme", "acme", "Acme ", "Twice", "Newcomer", "012"],
    "upc_code": ["", "", "0", *map(str, range(1, 60))],
    "mfr_num": ["", *(f"M{n}" for n in range(30))],
    "mfr_name": ["", "Maker", "MAKER", "Other"],
    "size": SIZES[1:],
    "unit": ["", "B", "1B", "EA"],
    "unitqty": ["", "", "2", "02", "1", " "],
    "cost": ["", "1", " 2.5 ", "4e0", "-1"],
    "list": ["", "0", "3.", ".5", "1_0", "125E-2", "-2"],
}
INVALID_PRICES = ["n/a", " ", "$5", "nan", "1e999", "2f", "1,200", "1__0"]
RUN_DATES = [datetime.date(2025, month, 1) for month in (1, 4, 7, 10)]
FLAGS = [True, True, True, False, None]


def generate_messy_tables(seed: int, valid_feed: bool = False) -> dict[str, list[dict]]:
    """Generate all input tables. With ``valid_feed``, no file fails, so strict imports reach stale-record cleanup."""
    rng = random.Random(seed)
    files, rows = _generate_feed(rng, valid_feed)
    file_ids = [None, 999, *(file["file_id"] for file in files)]
    categories = _generate_categories()
    category_ids = [
        None,
        "",
        "unknown",
        *(category["category_id"] for category in categories[:9]),
        "deep39",
    ]
    products = _generate_products(rng, rows, file_ids, category_ids)
    # The highest IDs belong to deleted records and must not be reused for new records.
    product_ids = [*(product["product_id"] for product in products), 5000]
    variants = _generate_variants(rng, products, product_ids, file_ids)
    variant_ids = [*(variant["variant_id"] for variant in variants), 7000]
    tables = {
        "feed_files": files,
        "feed_rows": rows,
        "products": products,
        "product_variants": variants,
        "product_options": _generate_options(rng, product_ids),
        "variant_costs": _generate_costs(rng, variant_ids),
        "partners": [
            {"partner_id": n, "name": name, "active": rng.choice(FLAGS)}
            for n, name in enumerate(["Acme", "Twice", None, "", "Twice", "12"])
        ],
        "supplier_prices": _generate_supplier_prices(rng, product_ids, variant_ids),
        "image_sources": _generate_image_sources(),
        "shop_requests": _generate_requests(
            rng, product_ids, variant_ids, category_ids
        ),
        "shop_categories": categories,
        "companies": _companies(logo=None if valid_feed else b"logo"),
    }
    for table in tables.values():
        rng.shuffle(table)
    return tables


def generate_cells(
    rng: random.Random, columns: list[str], invalid_rate: float = 0
) -> dict[str, str]:
    """Generate one vendor sheet row, injecting an invalid cell with probability ``invalid_rate``."""
    row = {
        name: rng.choice(CELL_VALUES.get(name.rstrip("_123"), ["", "x"]))
        for name in columns
    }
    if rng.random() < invalid_rate:
        invalid_column = rng.choice(
            [
                name
                for name in columns
                if name.startswith(("cost", "list", "product_code"))
            ]
        )
        row[invalid_column] = (
            "" if invalid_column == "product_code" else rng.choice(INVALID_PRICES)
        )
    return row


def _generate_feed(rng, valid_feed):
    field_names = [field.name for field in FIELDS]
    layouts = [
        field_names,
        field_names,
        ["product_code", "cost_1", "list_1", "list_2"],
        [n for n in field_names if n[-2:] != "_2"],
    ]
    baseline_rows = {
        code: generate_cells(rng, field_names) | {"product_code": code}
        for code in PRODUCT_CODES
    }
    file_specs = [
        *(("done", run_date) for run_date in RUN_DATES[:3] for _ in range(4)),
        *[("inbox", RUN_DATES[3])] * 4,
    ]
    files, rows = [], []
    for file_id, (folder, run_date) in enumerate(
        [*file_specs, ("inbox", None), (None, RUN_DATES[1]), ("missing", None)], 10
    ):
        name = rng.choice(
            [
                "a.v2.csv",
                "plain",
                "a_Split_1.csv",
                "a_split_1.csv",
                ".hidden",
                "é/ü=%.xlsx",
            ]
        )
        mimetype = rng.choice([CSV_MIMETYPE, CSV_MIMETYPE, XLSX_MIMETYPE, None])
        batches_done = rng.choice([None, 0, 1, 2, 9])
        if folder != "missing":
            files.append(
                make_vendor_file(
                    file_id,
                    folder,
                    run_date=run_date,
                    file_name=name,
                    mimetype=mimetype,
                    batches_done=batches_done,
                )
            )
        for row_no in rng.sample(range(3500), 25):
            columns = layouts[file_id % 4]
            cells = (
                generate_cells(rng, columns, 0 if valid_feed else 0.08)
                if rng.random() < 0.3
                else baseline_rows[rng.choice(PRODUCT_CODES)]
            )
            present_columns = [
                name
                for name in columns
                if name == "product_code" or rng.random() > 0.02
            ]
            rows.append(
                {
                    "file_id": file_id,
                    "row_no": row_no,
                    **{name: cells[name] for name in present_columns},
                }
            )
    if not valid_feed:
        files += [
            make_vendor_file(40, run_date=RUN_DATES[3]),
            make_vendor_file(5, "done", run_date=datetime.date(2025, 2, 1)),
        ]
        rows.append({"file_id": 22, "row_no": 4000, "cost_1": "x", "list_3": "y"})
    return files, rows


def _generate_products(rng, rows, file_ids, category_ids):
    field_names = [field.name for field in FIELDS]
    inbox_entries = list(
        build_entries([row for row in rows if 22 <= row["file_id"] <= 26]).values()
    )
    stored_entries = rng.sample(inbox_entries, len(inbox_entries) // 2) + [
        parse_row(generate_cells(rng, field_names)) for _ in range(40)
    ]
    products = []
    for index, entry in enumerate(stored_entries):
        product = {
            name: (
                entry[name]
                if index < len(stored_entries) - 40 or rng.random() > 0.1
                else None
            )
            for name in field_names
        }
        product |= {
            name: rng.choice(FLAGS + [True] * 6)
            for name in ("active", "is_published", "sale_ok")
        }
        product |= {
            name: rng.choice(FLAGS[2:])
            for name in ("to_remove", "image_updated", "image_failed", "has_image")
        }
        products.append(
            product
            | {
                "product_id": index * 3 - 6,
                "name": product["name"] or "",
                "default_code": rng.choice([None, "REF"]),
                "description_sale": rng.choice([None, *TEXTS]),
                "list_price": rng.choice([None, 0.0, 3.0, 7.5]),
                "uom": rng.choice([None, "unit", "dozen", "kg", "pallet"]),
                "routes": rng.choice([None, [], ["buy", None, "buy"], ["dropship"]]),
                "category_ids": rng.choice(
                    [None, *(rng.choices(category_ids, k=k) for k in (0, 1, 2, 4))]
                ),
                "file_id": rng.choice(file_ids),
            }
        )
    products[-1]["product_code"] = products[-2]["product_code"] = ""
    return products


def _generate_links(rng):
    links = [
        make_option_link(rng.choice(["Size", "Size", "Color", None]), rng.choice(SIZES))
        for _ in range(rng.randrange(4))
    ]
    return rng.choice([None, links, links, links + links, [*links, None]])


def _generate_variants(rng, products, product_ids, file_ids):
    product_skus = [
        (product["product_id"], slot["sku"])
        for product in products
        for slot in get_unit_slots(product)
    ]
    random_skus = [
        (
            rng.choice(product_ids),
            rng.choice([None, "", "old", rng.choice(product_skus)[1]]),
        )
        for _ in range(40)
    ]
    return [
        {
            "variant_id": index,
            "product_id": product_id,
            "default_code": sku,
            "size": rng.choice(SIZES),
            "unit": rng.choice([None, "EA"]),
            "unitqty": rng.choice([None, "1"]),
            "base_list_price": rng.choice([None, 0.0, 3.0, 10.0, 6.5, -2.0]),
            "lst_price": rng.choice([None, 0.0, 3.0, 10.0]),
            "active": rng.choice(FLAGS),
            "to_remove": rng.choice(FLAGS[2:]),
            "file_id": rng.choice(file_ids),
            "linked_options": _generate_links(rng),
        }
        for index, (product_id, sku) in enumerate(
            [
                *rng.sample(product_skus, len(product_skus) * 3 // 4),
                *random_skus,
                (5000, "stray"),
            ]
        )
    ]


def _generate_options(rng, product_ids):
    keys = [
        key
        for key in itertools.product(product_ids, ["Size", "Color"], SIZES[1:])
        if rng.random() < 0.3
    ]
    return [
        {
            "option_id": option_id,
            "product_id": product_id,
            **make_option_link(attribute, value),
            "price_extra": rng.choice([None, 0.0, 1.5, -2.0]),
            "active": rng.choice(FLAGS),
            "line_active": rng.choice(FLAGS[2:]),
        }
        for option_id, (product_id, attribute, value) in zip(
            rng.sample(range(2000), len(keys)), keys
        )
    ]


def _generate_costs(rng, variant_ids):
    keys = [
        key
        for key in itertools.product(variant_ids, [2, 3, None])
        if rng.random() < 0.6
    ]
    return [
        {
            "cost_id": n,
            "variant_id": variant_id,
            "company_id": company_id,
            "cost": rng.choice([None, 0.0, 2.0, 5.0, 8.0]),
        }
        for n, (variant_id, company_id) in enumerate(keys)
    ]


def _generate_supplier_prices(rng, product_ids, variant_ids):
    return [
        {
            "price_id": n,
            "partner_id": rng.choice([0, 1, 4, 900]),
            "product_id": rng.choice([None, *product_ids]),
            "variant_id": rng.choice([None, rng.choice(variant_ids)]),
            "company_id": rng.choice([None, 2, 2, 3]),
            "currency": rng.choice(["USD", "USD", "USD", "EUR", None]),
            "price": rng.choice([None, 0.0, 1.0, 1.0, 2.0, 3.0]),
            "min_qty": rng.choice([None, 0.0, 1.0, 5.0]),
        }
        for n in range(900)
    ]


def _generate_image_sources():
    responses = [
        (200, "image/png", b"one"),
        (200, "image/png", b"one"),
        (200, "image/gif", b"two"),
        (200, "text/html", b"page"),
        (200, None, b"untyped"),
        (200, "image/png", b""),
        (404, "image/png", b"gone"),
        (None, None, None),
    ]
    return [
        dict(zip(("url", "http_status", "content_type", "content"), (url, *response)))
        for url, response in zip(URLS[5:], responses)
    ]


def _generate_requests(rng, product_ids, variant_ids, category_ids):
    requests = [
        {
            "request_id": n,
            "requested_at": NOON
            + datetime.timedelta(minutes=rng.randrange(0, 240, 20)),
            "kind": rng.choice(
                ["search", "search", "product", "image", "price", "wishlist", "compare"]
            ),
            "visitor_id": rng.choice([None, 1, 2, 3]),
            "company_id": rng.choice([None, 2, 2, 3, 4, 99]),
            "user_groups": rng.choice(
                [
                    None,
                    [],
                    ["public"],
                    ["Portal"],
                    [None],
                    [None, "portal"],
                    ["technical"],
                ]
            ),
            "cart_quantity": rng.choice([None, 2]),
            "phrase": rng.choice(SEARCH_PHRASES),
            "in_description": rng.choice(FLAGS[2:]),
            "category_id": rng.choice([None, rng.choice(category_ids)]),
            "facets": rng.choice([None, _generate_links(rng)]),
            "product_id": rng.choice([None, *product_ids[::2]]) if n % 3 else None,
            "variant_id": rng.choice([None, *variant_ids[::3]]),
            "uom": rng.choice([None, "unit", "dozen", "kg", "pallet"]),
            "offer_price": rng.choice([None, 1.0, 20.0]),
        }
        for n in range(1200)
    ]
    return requests + rng.choices(requests, k=150)


def _companies(logo):
    columns = ("company_id", "hide_cart_public", "currency", "currency_rate")
    settings = [(2, True, "USD", None), (3, None, "EUR", 0.9), (4, False, "CAD", 1.25)]
    return [
        dict(zip(columns, values), name="Shop", stale_policy="archive", logo=logo)
        for values in settings
    ]


def _generate_categories():
    parents = {
        "root": None,
        "a": "root",
        "b": "root",
        "aa": "a",
        "self": "self",
        "x": "y",
        "y": "x",
        "z": "x",
        "lost": "gone",
    }
    parents |= {
        f"deep{level}": f"deep{level - 1}" if level else "aa" for level in range(40)
    }
    return [
        {"category_id": child, "parent_id": parent, "name": "Category"}
        for child, parent in parents.items()
    ]
