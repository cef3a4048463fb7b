"""Jobs that derive current pages, links, terms and redirects from the crawler's fetch log."""
