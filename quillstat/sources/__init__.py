"""Sources: raw text lines to typed tables, with quarantines for lines that do not parse."""
