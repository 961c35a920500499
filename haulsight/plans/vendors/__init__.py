"""Normalise three vendors' status poll responses to a common schema and measure their quality."""
