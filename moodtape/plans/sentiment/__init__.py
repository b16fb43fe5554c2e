"""Jobs that build, merge, refresh and explain daily sentiment series."""
