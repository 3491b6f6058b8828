"""Column-expression helpers built only from ``pyspark.sql.functions``."""

from marksman.functions.text import ascii_trim, normalized_label, over_width, strip_enclosing_quotes
from marksman.functions.encode import ordinal_code, band
from marksman.functions.numeric import pearson, plain_number_text

__all__ = [
    "ascii_trim",
    "normalized_label",
    "over_width",
    "strip_enclosing_quotes",
    "ordinal_code",
    "band",
    "pearson",
    "plain_number_text",
]
