"""Code tables applied by the silver cleanse.

Each mapping goes from the trimmed, upper-cased source code to its label.
Anything not listed, NULL and empty text included, becomes ``NOT_AVAILABLE``.
"""

NOT_AVAILABLE = "n/a"

# CRM marital status codes.
MARITAL_STATUS = {"M": "Married", "S": "Single"}

# CRM gender codes; spelled-out words are not accepted by the CRM rule.
CRM_GENDER = {"F": "Female", "M": "Male"}

# Product line codes.
PRODUCT_LINE = {"R": "Road", "S": "Other Sales", "M": "Mountain", "T": "Touring"}

# ERP gender codes, which do accept the spelled-out words.
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# Country aliases, matched ignoring case; other country values pass through trimmed.
COUNTRY_ALIASES = {"US": "United States", "USA": "United States", "DE": "Germany"}

# Prefix some ERP demographic ids carry in front of the CRM customer number.
DEMOGRAPHICS_ID_PREFIX = "NAS"
