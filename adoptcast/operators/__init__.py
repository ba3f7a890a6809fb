"""The analytics as DataFrame -> DataFrame operators."""
