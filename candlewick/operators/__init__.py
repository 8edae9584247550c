"""The analytics, as DataFrame -> DataFrame transforms."""
