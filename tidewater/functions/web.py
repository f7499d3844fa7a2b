"""Email and website parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The host of an http or https address, in either case: the text after :// up to the next /.
WEBSITE_HOST = r"(?i)^https?://([^/]*)"


def website_domain(website: Column) -> Column:
    """Lowercased host of a website without one leading ``www.``.

    Null when the website is null, has no http(s) scheme, or the host is empty.
    Other subdomains are kept.
    """
    host = F.lower(F.regexp_extract(website, WEBSITE_HOST, 1))
    return F.when(host != "", F.regexp_replace(host, r"^www\.", ""))


def email_domain(email: Column) -> Column:
    """Lowercased text after the last ``@``; null for null emails and emails without ``@``."""
    return F.when(email.contains("@"), F.lower(F.substring_index(email, "@", -1)))


def swap_email_domain(email: Column, domain: Column) -> Column:
    """Local part (before the first ``@``) joined to a new domain.

    The address is kept as it is when it has no ``@`` or the domain is null.
    """
    return (F.when(email.contains("@") & domain.isNotNull(),
                   F.concat(F.substring_index(email, "@", 1), F.lit("@"), domain))
            .otherwise(email))
