"""Names shared by every layer: trade columns, rule tags and table names."""

# The thirteen fields of a trade record, in file order.
TRADE_COLUMNS = (
    "trade_id",
    "trade_date",
    "settlement_date",
    "trader",
    "counterparty",
    "asset_class",
    "symbol",
    "side",
    "quantity",
    "price",
    "currency",
    "broker",
    "status",
)

# Fields a trade must carry, in the order their missing-field tags are written.
REQUIRED_COLUMNS = (
    "trade_id",
    "trade_date",
    "trader",
    "counterparty",
    "asset_class",
    "symbol",
    "side",
    "quantity",
    "price",
    "currency",
)

# Free-text column some desks add; carried through but never checked.
NOTES_COLUMN = "notes"

# Bronze row identity and feed order: file name, then 1-based data line.
FILE_COLUMN = "source_file"
ROW_COLUMN = "row_no"
BRONZE_KEY = (FILE_COLUMN, ROW_COLUMN)

VALID_SIDES = ("Buy", "Sell")
KNOWN_ASSET_CLASSES = ("Equity", "FX", "Fixed Income")

# Reason text written on rejected rows: each tag as "|REJECT:<tag>".
REJECT_PREFIX = "|REJECT:"
ISSUES_COLUMN = "_validation_issues"

# Internal columns added by validation.
REJECT_TAGS = "_reject_tags"
WARNING_TAGS = "_warning_tags"

# Groups of gold tables a run can ask for.
GOLD_GROUPS = {
    "pnl": ("pnl_by_symbol", "pnl_by_trader", "pnl_summary"),
    "positions": ("net_positions", "position_snapshot"),
}
GOLD_DATASETS = GOLD_GROUPS["pnl"] + GOLD_GROUPS["positions"]

# Catalog names of the nine published tables, keyed by dataset.
CATALOG_TABLES = {
    "bronze": "bronze_trades",
    "valid_trades": "silver_valid",
    "rejected_trades": "silver_rejected",
    "warnings": "silver_warnings",
    "pnl_by_symbol": "gold_pnl_by_symbol",
    "pnl_by_trader": "gold_pnl_by_trader",
    "pnl_summary": "gold_pnl_summary",
    "net_positions": "gold_net_positions",
    "position_snapshot": "gold_position_snapshot",
}

# Landing files a trade run picks up.
TRADE_FILE_GLOB = "trades_*.csv"
