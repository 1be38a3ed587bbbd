"""Declared schemas of the shop and blog tables.

Keys are 64-bit serials named ``<table>_id``; attributes carry their table's prefix;
a foreign key has the parent's key name.  Blog audit columns are integer epoch
seconds, shop timestamps are ``TIMESTAMP_NTZ``.  Tables may hold further columns,
which every operator passes through.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, I, B = T.LongType(), T.StringType(), T.IntegerType(), T.BooleanType()
PRICE = T.DecimalType(12, 2)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SHOP_SCHEMAS: dict[str, T.StructType] = {
    "shop_category": _struct(("category_id", L), ("category_title", S),
                             ("category_enabled", B)),
    "item": _struct(("item_id", L), ("item_name", S), ("item_price", PRICE),
                    ("category_id", L), ("item_popular", B)),
    "item_price_history": _struct(("item_price_history_id", L), ("item_id", L), ("price", PRICE),
                                  ("valid_from", TS)),
    "shop_customer": _struct(("customer_id", L), ("customer_name", S)),
    "shop_order": _struct(("order_id", L), ("customer_id", L), ("order_created", TS)),
    "item__order": _struct(("item_id", L), ("order_id", L), ("item__order_quantity", I)),
}

BLOG_SCHEMAS: dict[str, T.StructType] = {
    "blog_section": _struct(("section_id", L), ("section_title", S), ("section_created", I),
                            ("section_updated", I)),
    "blog_category": _struct(("category_id", L), ("category_title", S), ("section_id", L),
                             ("category_created", I), ("category_updated", I)),
    "blog_user": _struct(("user_id", L), ("user_name", S), ("user_email", S),
                         ("user_age", I), ("user_created", I), ("user_updated", I)),
    "post": _struct(("post_id", L), ("post_title", S), ("post_content", S),
                    ("category_id", L), ("post_created", I), ("post_updated", I)),
    "post_comment": _struct(("comment_id", L), ("comment_text", S), ("post_id", L),
                            ("user_id", L), ("comment_created", I), ("comment_updated", I)),
    "tag": _struct(("tag_id", L), ("tag_name", S), ("tag_created", I), ("tag_updated", I)),
    "post__tag": _struct(("post_id", L), ("tag_id", L)),
    "post_save": _struct(("save_id", L), ("post_id", L), ("post_title", S),
                         ("post_content", S), ("category_id", L),
                         ("set_fields", T.ArrayType(S, True)), ("saved_at", TS)),
}

SCHEMAS: dict[str, T.StructType] = {**SHOP_SCHEMAS, **BLOG_SCHEMAS}

# Key column of each entity table; link tables and the save feed have none.
PRIMARY_KEYS: dict[str, str] = {
    "shop_category": "category_id", "item": "item_id", "shop_customer": "customer_id",
    "shop_order": "order_id", "blog_category": "category_id", "blog_user": "user_id",
    "post": "post_id", "post_comment": "comment_id", "tag": "tag_id",
    "blog_section": "section_id", "item_price_history": "item_price_history_id",
}

# Declared foreign keys: (child table, column, parent table, parent key).
SHOP_FOREIGN_KEYS = [
    ("item", "category_id", "shop_category", "category_id"),
    ("shop_order", "customer_id", "shop_customer", "customer_id"),
    ("item__order", "item_id", "item", "item_id"),
    ("item__order", "order_id", "shop_order", "order_id"),
]
BLOG_FOREIGN_KEYS = [
    ("post", "category_id", "blog_category", "category_id"),
    ("post_comment", "post_id", "post", "post_id"),
    ("post_comment", "user_id", "blog_user", "user_id"),
    ("post__tag", "post_id", "post", "post_id"),
    ("post__tag", "tag_id", "tag", "tag_id"),
]

# Columns a post save can assign.
POST_SAVE_FIELDS = ["post_title", "post_content", "category_id"]
