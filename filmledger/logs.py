"""CLI logging setup: human-readable text, or JSON lines for log collectors."""

import json
import logging
from datetime import UTC, datetime

from filmledger.settings import RunSettings


class JsonLinesFormatter(logging.Formatter):
    """Formats each log record as a single-line JSON object."""

    def format(self, record: logging.LogRecord) -> str:
        entry = {
            "time": datetime.fromtimestamp(record.created, UTC).isoformat(),
            "severity": record.levelname,
            "logger": record.name,
            "message": record.getMessage(),
        }
        if record.exc_info:
            entry["error"] = self.formatException(record.exc_info)
        return json.dumps(entry, ensure_ascii=False)


def configure_logging(settings: RunSettings) -> None:
    """Send the package's logs to stderr, keeping stdout free for results."""
    handler = logging.StreamHandler()
    if settings.log_format == "json":
        handler.setFormatter(JsonLinesFormatter())
    else:
        handler.setFormatter(
            logging.Formatter("%(asctime)s %(levelname)s %(name)s: %(message)s")
        )
    logger = logging.getLogger(__package__)
    logger.handlers = [handler]
    logger.setLevel(settings.log_level)
