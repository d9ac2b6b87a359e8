"""Training corpus configuration, shared by the reports and the pipeline."""

from fleetgauge.llm.mixing import Mixture, round_robin_weights
from fleetgauge.llm.url_filter import UrlRule

URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

MIXTURE = Mixture(round_robin_weights([3, 1, 2]), budget=1.5, most_repeats=2)

TOKENIZER = "byte_bpe_50k.json"
