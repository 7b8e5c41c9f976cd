"""Job settings and defaults."""

from dataclasses import dataclass
from datetime import date

from tickerloom.functions.encoders import Encoder, HashingEncoder

LOOKBACK_DAYS = 90
MOVE_THRESHOLD = 0.03
FALLBACK_TICKERS = "AAPL,MSFT,NVDA"

# The account used for unauthenticated callers. It also owns the agent's reports.
DEFAULT_ACCOUNT = "desk@accounts.example"
REPORT_MODEL = "analyst-2"


@dataclass(frozen=True)
class Chunking:
    """Text chunking settings. Lengths are measured in Unicode code points.

    A chunk must be longer than `min_chars` to be kept. The number of chunks per article is
    unlimited unless `max_chunks` is set, in which case the remaining text is dropped.
    """

    size: int = 800
    overlap: int = 100
    min_chars: int = 50
    max_chunks: int | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.size:
            raise ValueError(
                f"overlap must lie in [0, {self.size}), got {self.overlap}"
            )
        if not 0 <= self.min_chars < self.size:
            raise ValueError(
                f"min_chars must lie in [0, {self.size}), got {self.min_chars}"
            )
        if self.max_chunks is not None and self.max_chunks < 1:
            raise ValueError(
                f"max_chunks must be positive or None, got {self.max_chunks}"
            )


@dataclass(frozen=True)
class RefreshSettings:
    """Settings for a refresh run. The ticker and article limits are disabled by default.

    With `learn_boilerplate`, a page's body is extracted by removing content repeated across its
    site, regardless of HTML tags.
    """

    as_of: date
    lookback_days: int = LOOKBACK_DAYS
    move_threshold: float = MOVE_THRESHOLD
    chunking: Chunking = Chunking()
    encoder: Encoder = HashingEncoder()
    fallback_tickers: str = FALLBACK_TICKERS
    max_tickers: int | None = None
    articles_per_ticker: int | None = None
    learn_boilerplate: bool = False

    def __post_init__(self) -> None:
        if self.lookback_days < 0:
            raise ValueError(
                f"lookback_days must not be negative, got {self.lookback_days}"
            )
        if self.move_threshold <= 0:
            raise ValueError(
                f"move_threshold must be positive, got {self.move_threshold}"
            )
