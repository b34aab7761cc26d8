"""DataFrame transforms: cleaning, ARR, totals, tagging, calendar-mode
lifecycles, bridges, waterfalls and price/volume/mix effects."""
