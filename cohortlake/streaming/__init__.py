"""Per-visit counts kept current while participant links arrive as a stream."""
