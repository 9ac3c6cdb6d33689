"""Column expressions: decoding and encoding list literals, ids, years."""

from marquee.functions.literals import (
    decode_list,
    decode_record_field,
    decode_records_where,
    encode_list,
    extract_year,
    first_as_int,
    is_list_literal,
    normalize_literals,
    parse_bigint,
)
from marquee.functions.terms import (
    canonicalize_terms,
    fill_empty_lists,
    fill_nulls,
    split_delimited,
)

__all__ = [
    "canonicalize_terms",
    "decode_list",
    "decode_record_field",
    "decode_records_where",
    "encode_list",
    "extract_year",
    "fill_empty_lists",
    "fill_nulls",
    "first_as_int",
    "is_list_literal",
    "normalize_literals",
    "parse_bigint",
    "split_delimited",
]
