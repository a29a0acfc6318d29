from __future__ import annotations

import pytest

from strongroom.vault.mapping import MappingError, validate_mapping, load_mapped_source
from tests.support import to_multiset, make_df

SALE_HUB_KEYS = {"hub_till": ["shop", "till"], "hub_item": ["item"]}
MAPPING = {
    "hubs": {
        "hub_item": [
            {"table": "items", "key": ["code"]},
            {"table": "sales", "key": ["item"]},
        ],
        "hub_till": [{"table": "sales", "key": ["shop", "till"]}],
    },
    "links": {"link_sale": [{"table": "sales", "hubs": SALE_HUB_KEYS}]},
    "satellites": {
        "sat_price": [{"table": "sales", "hubs": SALE_HUB_KEYS, "payload": ["price"]}]
    },
}


def make_source_tables(spark, *extra_sales):
    sales = [
        ("s", 1, "tea", 2.5),
        ("s", 1, " TEA", 2.5),
        ("s", None, "jam", 1.0),
        *extra_sales,
    ]
    sales_schema = {
        "shop": "string",
        "till": "int",
        "item": "string",
        "price": "double",
    }
    items_df = make_df(spark, {"code": "string"}, [("Tea",)])
    return {"items": items_df, "sales": make_df(spark, sales_schema, sales)}


def test_incremental_load_adds_only_new_records_and_links_join_to_hubs(
    spark, warehouse
):
    load_mapped_source(warehouse, MAPPING, make_source_tables(spark), 2019)
    entities = load_mapped_source(
        warehouse, MAPPING, make_source_tables(spark, ("s", 1, "tea", None)), 2020
    )
    items_df, tills_df, sales_df, prices_df = (
        warehouse.read(entity.table) for entity in entities
    )

    assert to_multiset(items_df, "item_key", "record_source") == to_multiset(
        [("TEA", "items"), ("JAM", "sales")]
    )
    assert to_multiset(prices_df, "price", "load_year") == to_multiset(
        [(2.5, 2019), (None, 2020)]
    )
    joined_df = (
        sales_df.join(items_df, "item_pk")
        .join(tills_df, "till_pk")
        .join(prices_df, "sale_pk")
    )
    assert to_multiset(
        joined_df, "item_key", "till_key_1", "till_key_2"
    ) == to_multiset([("TEA", "S", "1")] * 2)


@pytest.mark.parametrize(
    ("link_source", "fault"),
    [
        (
            {"table": "sales", "hubs": {**SALE_HUB_KEYS, "hub_item": ["sku"]}},
            "sales has no column sku",
        ),
        ({"table": "refunds", "hubs": SALE_HUB_KEYS}, "no table refunds"),
        (
            {"table": "sales", "hubs": {**SALE_HUB_KEYS, "hub_till": ["till"]}},
            "no hub hub_till with a key",
        ),
        ({"table": "sales"}, "needs a key"),
    ],
)
def test_rejects_invalid_mapping(spark, link_source, fault):
    with pytest.raises(MappingError, match=f"link_sale: {fault}"):
        validate_mapping(
            {**MAPPING, "links": {"link_sale": [link_source]}},
            make_source_tables(spark),
        )
