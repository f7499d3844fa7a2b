"""Column expressions built from Spark's built-in functions, so they stay inside generated code."""

from tidewater.functions.dates import age_on
from tidewater.functions.numeric import plus_one, square, square_udf
from tidewater.functions.text import (clean_text, space_split, strip_marks_lower)
from tidewater.functions.web import email_domain, swap_email_domain, website_domain

__all__ = [
    "age_on", "plus_one", "square", "square_udf", "clean_text", "space_split",
    "strip_marks_lower", "email_domain", "swap_email_domain", "website_domain",
]
