"""Template-based draft replies to reviews."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_IMPROVEMENTS = {
    "サポートセンター関連": "窓口の研修を見直し、お問い合わせには一営業日以内にお返事します。",
    "自転車の整備状態関連": "点検の巡回を増やし、不具合のある自転車はその日のうちに回収します。",
    "アプリ関連": "アプリの画面と動作を点検し、次回の更新で使いにくい箇所を直します。",
    "金額関連": "料金の内訳をご利用前に表示し、プランの内容も見直します。",
}


@dataclass(frozen=True)
class ReplyTemplate:
    """Reply text lines. Categories not in ``improvements`` fall back to ``general_improvement``."""

    greeting: str = "いつも当サービスをご利用いただき、ありがとうございます。"
    thanks: str = "貴重なご感想をお寄せくださり、心より御礼申し上げます。"
    apology: str = "このたびはご不便をおかけし、誠に申し訳ございません。"
    improvements: Mapping[str, str] = field(default_factory=_IMPROVEMENTS.copy)
    general_improvement: str = (
        "いただいたご意見は毎週の運営会議で共有し、改善計画に加えます。"
    )


def with_replies(
    enriched: DataFrame, template: ReplyTemplate = ReplyTemplate()
) -> DataFrame:
    """Add ``tone`` and a three-line ``auto_reply`` based on ``category`` and ``sentiment_score``."""
    is_complaint = F.col("sentiment_score") < 0
    tone = F.when(is_complaint, "apology").when(~is_complaint, "thanks")
    opening = F.when(is_complaint, template.apology).when(
        ~is_complaint, template.thanks
    )
    improvement = F.coalesce(
        *(
            F.when(F.col("category") == category, line)
            for category, line in template.improvements.items()
        ),
        F.lit(template.general_improvement),
    )
    reply = F.concat(F.lit(f"{template.greeting}\n"), opening, F.lit("\n"), improvement)
    return enriched.withColumns({"tone": tone, "auto_reply": reply})
