"""FpML reporting vocabulary used to pick trade fields out of messages.

These values must match the messages exactly: comparisons are on the full attribute text.
"""

# Namespace and root element of an FpML 5 trade activity report.
REPORTING_NAMESPACE = "http://www.fpml.org/FpML-5/reporting"
ROOT_ELEMENT = "eventActivityReport"

# Identifier schemes that select the extracted trade fields.
MUREX_TRADE_ID_SCHEME = "http://clearing.example/coding-scheme/murex-trade-id"
USI_SCHEME = "http://www.fpml.org/coding-scheme/external/unique-transaction-identifier"
USI_NAMESPACE_ISSUER_SCHEME = "USINamespace"

# Identifier schemes whose values follow one trade through its messages.
LINKED_ID_SCHEMES = (
    MUREX_TRADE_ID_SCHEME,
    "http://clearing.example/coding-scheme/murex-contract-id",
    USI_SCHEME,
)

# Elements that name a party, a trade or a message.
NAMING_ELEMENTS = ("partyId", "partyName", "sentBy", "sendTo", "issuer", "tradeId", "messageId", "correlationId")

# Party roles of the party pivot, in column order, with the pivot's column names.
PIVOT_ROLES = (
    ("party1", "party1"),
    ("party2", "party2"),
    ("clearingDCO", "party_clearingDCO"),
    ("clearingBroker1", "party_clearingBroker1"),
    ("tradeSource", "party_tradeSource"),
)

# Fixed keys of the extracted message map, in the order they are set.
FIXED_MESSAGE_KEYS = ("trade_date", "murex_trade_id", "usinamespace", "usi")

# Columns of the flat trade table, each read from the message map key of the same name.
FLAT_COLUMNS = (
    "clearingBroker1",
    "clearingDCO",
    "murex_trade_id",
    "party1",
    "party2",
    "tradeSource",
    "trade_date",
    "usi",
    "usinamespace",
)

# Exported XML layout: the row key first, then the exported columns (clearingBroker1 is not exported).
EXPORT_KEY = ("MUREX_TRADE_ID", "murex_trade_id")
EXPORT_COLUMNS = (
    ("CLEARINGDCO", "clearingDCO"),
    ("PARTY1", "party1"),
    ("PARTY2", "party2"),
    ("TRADESOURCE", "tradeSource"),
    ("TRADE_DATE", "trade_date"),
    ("USI", "usi"),
    ("USINAMESPACE", "usinamespace"),
)
