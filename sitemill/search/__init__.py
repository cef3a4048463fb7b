"""Article search indexes, saved queries and search log reports."""
