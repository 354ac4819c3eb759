"""Restaurant analytics: customer purchases, membership impact and loyalty points."""
