"""Domain constants for the offer data. Strings use precomposed Unicode (NFC)."""

from datetime import date

# Placeholders for fields missing from a hotel card.
UNNAMED = "Không rõ"
SOLD_OUT = "Hết phòng"
NO_REVIEWS = "Chưa có"
BLANK_REVIEWS = "Chưa có đánh giá"

# Weekday labels, Monday to Sunday.
WEEKDAYS = ("Thứ Hai", "Thứ Ba", "Thứ Tư", "Thứ Năm", "Thứ Sáu", "Thứ Bảy", "Chủ Nhật")
WEEKEND = WEEKDAYS[5:]

# Peak-demand nights: Christmas Eve, Christmas Day and New Year's Eve.
PEAK_HOLIDAY_DATES = (date(2025, 12, 24), date(2025, 12, 25), date(2025, 12, 31))

# Prices outside this range, in VND, are parsing errors: concatenated numbers or another currency.
MIN_PRICE = 10_000
MAX_PRICE = 100_000_000

# Upper bound of the guest rating scale. A rating of 0 means the hotel is unrated.
MAX_RATING = 10.0
