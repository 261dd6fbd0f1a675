"""Configuration for the crawled site."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Portal:
    """A publisher's name in `law_sources`, its base URL, and the URL path that identifies law links."""

    name: str = "Central Legal Portal"
    base_url: str = "https://portal.example/"
    law_path: str = "/Laws/LawDetails/"


DEFAULT_PORTAL = Portal()
