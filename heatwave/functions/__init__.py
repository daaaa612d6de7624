"""Scalar column functions: Java-compatible splitting, lengths, number
parsing and printing, and the text forms of a reading."""

from heatwave.functions.numbers import double_text, java_trim, parse_double, parse_long
from heatwave.functions.records import labelled, reading_csv, reading_text
from heatwave.functions.text import split_dropping_trailing, starts_with, utf16_length, utf8_text

__all__ = [
    "double_text",
    "java_trim",
    "labelled",
    "parse_double",
    "parse_long",
    "reading_csv",
    "reading_text",
    "split_dropping_trailing",
    "starts_with",
    "utf16_length",
    "utf8_text",
]
