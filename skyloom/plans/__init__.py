"""Domain jobs: pricing, travel, search, people records, crawl, graph, allocation, inventory, text."""
