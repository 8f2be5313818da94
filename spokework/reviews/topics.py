"""Key columns, categories and sentiment aspects shared by the review jobs."""

REVIEW_KEY = ("review_id",)

# Review categories in tie-breaking order: support, bicycle maintenance, app, pricing; then "other".
CATEGORIES = ("サポートセンター関連", "自転車の整備状態関連", "アプリ関連", "金額関連")
OTHER_CATEGORY = "その他"

# Maps each sentiment aspect to the prefix of its output columns.
ASPECTS = {
    "Support Service": "support",
    "Bicycle": "bicycle",
    "Application": "application",
    "Pricing": "pricing",
}
