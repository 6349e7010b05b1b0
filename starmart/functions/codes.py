"""Code lists the cleansing rules decode, as (accepted codes, label) pairs.

Codes are compared after removing surrounding spaces and upper-casing; every
value not listed (including blanks and NULL) becomes ``NOT_AVAILABLE``.
"""

from __future__ import annotations

NOT_AVAILABLE = "n/a"

# CRM marital status codes.
MARITAL_STATUS = ((("S",), "Single"), (("M",), "Married"))

# CRM gender codes; only the single letters are accepted.
CRM_GENDER = ((("M",), "Male"), (("F",), "Female"))

# Product line codes.
PRODUCT_LINE = ((("M",), "Mountain"), (("R",), "Road"), (("S",), "Other Sales"), (("T",), "Touring"))

# ERP gender codes; letters and full words are accepted.
ERP_GENDER = ((("F", "FEMALE"), "Female"), (("M", "MALE"), "Male"))

# ERP country codes rewritten to names; other countries pass through trimmed.
COUNTRY = ((("DE",), "Germany"), (("US", "USA"), "United States"))
