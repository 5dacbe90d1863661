"""Samples from which random strings and ordinary identifiers are told apart in any corpus."""

from __future__ import annotations

import random

# Names from programs, paths, dates, settings and words in capitals.
_ORDINARY = """
CompressionError _dir_deletions _CallableType _generic_init_subclass PERCENTEQUAL setFormula _features resume_reading localeconv _add_multipart
HAS_TLSv1_2 _get_elements_by_tagName_ns_helper _getAssertEqualityFunc getWithCentering itertools _GLOBAL_DEFAULT_TIMEOUT grouping_id setNumBuckets
_class_cleanups logical_invert CharacterData _str_isdecimal verify_mode firstChild lastrowid DocumentType _hash_pandas_object _can_fast_intersect
FTP_PORT _AnyMeta as_unordered QueueShutDown Float32Dtype _handle_option AF_ATMSVC _str_isdigit unregister_dialect SSLSocket _check_signal
SQLITE_LIMIT_EXPR_DEPTH try_to_time assertIsNot sched_rr_get_interval _decode_string _hidden_attrs global_enum _ge_from_gt _constants active_count
_colorize FastChildWatcher REGULAR_TYPES SQLITE_IOERR_CLOSE histogram2d full_like setbufsize _setDefault initgroups toSparse aggregationDepth
auth_header _make_datagram_transport _get_data Word2VecModel try_to_number file_close _split_scope_id print_exception_table TCP_SYNCNT hasAttributeNS
_open_mh_sequences_file _left_indexer _match_argument J1939_PGN_MAX _get_level_values is_quarter_start SectionProxy CO_OPTIMIZED CIRCUMFLEX BadZipfile
_keep_positive SCM_J1939_PRIO _quote_periods c_size_t getproxies_environment _drop_axis featureType contextlib DivisionUndefined _field_assign
LogisticRegressionTrainingSummary readlines _check_thread _is_dates_only _cast_addr gettempdirb _CD64_DISK_NUMBER Sequence ChiSqSelector close_called
body_encode set_categories setblocking ReadOnly _format_multi standardization ROUND_CEILING quick_ratio assertIsNotNone put_nowait si_status
SQLITE_CONSTRAINT timestamp_millis theta_union_agg add_done_callback encode_base64 SQLITE_CONSTRAINT_VTAB open_http searchsorted write_through
_denominator identical _accumulate AF_NETBEUI _mimetypes_read_windows_registry _addUnexpectedSuccess SQLITE_CREATE_TRIGGER _handleClassSetUp
SO_BINDTOIFINDEX INADDR_ALLHOSTS_GROUP _str_get_dummies _ver_stages LinearSVCTrainingSummary OneVsRestModel MSG_MORE _loopback_network
_get_fill_indexer_searchsorted SQLITE_TRANSACTION dataclass TIPC_SUB_CANCEL _split_addr_prefix swapaxes getconfig try_parse_json makelink BabylMessage
shiftRight settrace_all_threads _TreeClassifierParams _parts_normcase _CD64_EXTRACT_VERSION WRITABLE IP_ADD_MEMBERSHIP _get_numpy_record_dtype
starttls _handle_continuation_line separator1 _RESTRICTED_SERVER_CIPHERS _identify_group FancyURLopener loadDefaultStopWords CAN_EFF_MASK
iter_attachments _PredictorParams fileobject IPPROTO_UDP TypeConverters FunctionType ERA_T_FMT _get_code_position replaceWholeText fieldnames
_USE_POSIX_SPAWN SOCK_DGRAM reserved RegistryError _ECD_OFFSET MMDFMessage CLD_TRAPPED default_msec_format hll_sketch_agg SQLITE_NOTADB LC_CTYPE
_date_repr session_stats write_text multimode TCP_FASTOPEN_NO_COOKIE addFailure _ECD_ENTRIES_TOTAL _internal_poll repartition _comparable_version
usesTime categorySizes _get_conv _get_repr_footer UNEXPECTED_MESSAGE getStringOrderType FileHeader load_true IP_MULTICAST_IF getsource
_join_via_get_indexer get_native_id skipTest _proc_member InvalidURL ArrowDtype SO_DONTROUTE server_hostname _load_windows_store_certs intersectAll
_get_lineno_width SSLSession get_unixfrom createOrReplaceGlobalTempView _from_factorized microseconds is_unsigned_integer SQLITE_ERROR_SNAPSHOT
_hash_basis _min_count_stat_function setStepSize create_aggregate _PopenSelector correlate inputCols assert_type all_tasks itervalues redirect_request
to_timedelta _refresh assertDictEqual POSIX_SPAWN_CLOSE pipe_data_received with_name _validate_path load_ext2 sha3_384 _ChoicesPseudoAction
HasNumFeatures TLSVersion setWeightCol setLogRecordFactory _empty_java_param_map _copy_params create_gnu_header TypeAliasType ST_MANDLOCK fmt_spec
CERTIFICATE_REQUIRED PACKET_BROADCAST _ECD_SIGNATURE _CD_SIGNATURE posix_fallocate c_ssize_t _check_if_open ST_NOEXEC Fraction getAttributeNodeNS
UserList SUPPLEMENTAL_DATA SkipTest assertGreaterEqual getFormula _maybe_align_series_as_frame try_multiply register_converter formatyearpage
responses GNU_FORMAT to_period CHANNEL_BINDING_TYPES TIMEOUT_MAX LC_MESSAGES _report_invalid_netmask bitwise_left_shift _create_temporary ISTERMINAL
_proc_gnusparse_00 percentile_approx _CD64_OFFSET_START_CENTDIR DataError algorithms_available _accept_connection retrbinary _format_float_style
_is_integer validationIndicatorCol SQLITE_IOERR_ROLLBACK_ATOMIC inferred_type setMaxDepth _specialized_opmap _HasVarianceImpurity
_can_partial_date_slice Interaction einsum_path SMTPDataError sysconf_names extract_tb SQLITE_IGNORE FileType _ECD_DISK_NUMBER RTLD_GLOBAL
_transform_msg setMinTokenLength _fileobj SQLITE_DBCONFIG_TRUSTED_SCHEMA _str_contains Subnormal send_message date_part isUTF8BinaryCollation
fitIntercept read_windows_registry CAN_BCM_TX_READ with_suffix _sort_levels_monotonic _HAVE_THREAD_NATIVE_ID CAN_BCM_TX_EXPIRED timeouts systemId
UNPROCESSABLE_ENTITY _vectorize_call_with_signature _resolve_dtypes_and_context set_labels CAN_BCM_RX_STATUS get_dialect toLocalIterator
SQLITE_IOERR_ACCESS _duplicated suffix_map print_last assertRaises IP_HDRINCL Decnumber InvalidHeaderError _set_nodeName URLopener missingValue
totalNumNodes _read_args_from_files get_unverified_chain getScalingVec cert_store_stats _adjust_thread_count format_stack TFD_TIMER_ABSTIME
array_compact SQLITE_ALTER_TABLE gaierror parse_known_args DecisionTreeClassifier _mkstemp_inner OneVsRest putheader EAI_ADDRFAMILY _defaultLastResort
_read_readable distributed_id FIRST_EXCEPTION URI_TOO_LONG writerow EOFHeaderError Executor SQLITE_DBCONFIG_LEGACY_ALTER_TABLE
SQLITE_CREATE_TEMP_TABLE SQLITE_LIMIT_WORKER_THREADS get_stack get_terminal_size load_cert_chain SQLITE_DROP_TEMP_TRIGGER copysign regexp_extract_all
map_filter _batch_setitems setStringIndexerOrderType kwonlydefaults sampleBy getForceIndexLabel adapters Predictor to_variant_object
open_unknown_proxy KEY_UPDATE _str_getitem ehlo_resp USE_PROXY _init_write_gz _make_prefix HasInputCol apply_async resolution_string _selector_cls
format_map _tab_newline_replace normalize _collect_type_parameters O_DIRECT getNumTrees CancelledError SSLCertVerificationError getInverse
add_signal_handler _compute_suggestion_error drop_duplicates _CD64_DIRECTORY_RECSIZE SET_FUNCTION_ATTRIBUTE expectedFailure sslobject_class dngettext
formatweekheader SQLITE_READONLY_CANTLOCK removeResult getUserData vonmisesvariate assert_never _set_item CAN_BCM_RX_SETUP _getitem variant_get
capabilities _instantiatedSession _addExpectedFailure _values_for_argsort getheaders FSTRING_MIDDLE _cleanups supernet ADDITEMS _ensure_valid_index
surrogateDF kde_random _deduplicate is_reserved _comparables ElementwiseProduct serialize _ZipDecrypter annotation findlinestarts _copytree
CORO_CLOSED StreamReaderProtocol _FH_FILENAME_LENGTH read_feather _infer_return_type cssclass_month_head recallByThreshold MutableSequence
_parse_varint SOCK_CLOEXEC Int64Dtype Notation _index_iter setLocale _run_forever_cleanup cumulative_prod MFD_HUGE_512KB _localeconv TIPC_IMPORTANCE
_unknown_as_blank add_fns_to_class _CASE_COST _get_codename CLD_STOPPED NoOptionError pgettext NaiveBayes readonly SQLITE_ERROR getcontext modelType
IP_MAX_MEMBERSHIPS MISSING_EXTENSION _is_label_or_level_reference _contains_disallowed_url_pchar_re DISK_ONLY_3 has_proxy LocaleTextCalendar
get_level_values HAS_TLSv1_1 _call_soon MULTIPLE_CHOICES _callTestMethod JavaPredictionModel lru_cache AGEN_RUNNING _wrap_difference_result splitText
setUpperBoundsOnIntercepts _info_repr activeCount tcgetpgrp posexplode start_section Formatter spawnvpe _UnnamedSection _adjust_dst _summaryCls
_DefaultParamsReader__get_class MFD_HUGE_2GB asof_locs strerror getHandlerByName _lt_from_gt _release_save _dangling _reindex_multi _str_index
getproxies predictRaw load_dup _args_from_interpreter_flags set_http_debuglevel featureSubsetStrategy clear_flags add_parent _is_numpy_dev adjusted
_validate_indexer sched_getparam _fut_waiter LinearSVC isSupported _parse_dtype_strict st_geomfromwkb _wrap_close load_binint1 _tearDownPreviousClass
case_when localhost SQLITE_BUSY setAttributeNS AF_BRIDGE add_text gettempprefixb StringTemplateStyle getLabelType setAttribute xpath_double
char_length _get_strictErrorChecking _GiveupOnFastCopy _Environ sizeCentralDir iternext DateFromTicks get_body_encoding ReferenceType add_suffix
getargvalues _str_match single_quoted removeHandler GNU_TYPES flag_bits sectname _clip_with_scalar EWOULDBLOCK WrapperDescriptorType ImputerModel
_maybe_check_unique _ensure_directory SERVER_DONE DECODE_ERROR BINARY_OP _JavaClassificationModel unsetenv SEE_OTHER _check_running st_asbinary
_testOwnParam assertSetEqual validate load_long4 withCentering date_time KeyedRef tok_name release_lock findsource DuplicateOptionError _special
_decimal_sqrt_of_frac is_valid_utf8 appendData _classSetupFailed contiguous unix_dialect _NonUserDefinedCallables offset_data OP_NO_SSLv2
_get_code_object copyfile SupportsInt _create_dataframe _make_self_pipe binary_repr st_atime_ns _MOVE_COST getBootstrap setAttributeNode
security_level _repr_fits_vertical_ _FH_GENERAL_PURPOSE_FLAG_BITS substitute cleandoc writelines removeAttributeNS Binnumber _stream_reader AMPEREQUAL
_get_documentElement sort_complex subnet_of _get_schemaType _get_axis_name _DecisionTreeModel SQLITE_READ providerSpark kll_sketch_merge_float
allclose _splitattr _NotIterable from_fields cssclasses_weekday_head asarray_chkfinite float_power register_adapter _is_subnet_of is_alive
_hash_exception _IPv4Constants AddressInfo CLIENT_AUTH numNonzeros _signature_fromstr frombuffer register_archive_format is_leap_year ThreadError
DateOffset _get_hostport PROTOCOL_TLS_CLIENT FIRST_COMPLETED RWF_SYNC getLabels transpose enumerate _StreamProxy DecimalTuple make_file _init_param
parentNode sock_recvfrom_into array_min _name_sequence _source_traceback INADDR_MAX_LOCAL_GROUP getInterface _do_waitpid _append_child num_tickets
from_dict setMinTF _freqstr finalize _NAMED_FILTERS _formatter _collections_abc CAN_BCM_RX_TIMEOUT _Stream__read _get_values_repr POSIX_FADV_NORMAL
_from_values_or_dtype col_offset save_reduce broadcast_to XMLNS_NAMESPACE CORO_RUNNING _bin_openflags kll_sketch_get_n_float _SPECIAL_NAMES coroutines
GRND_NONBLOCK unique_inverse _build_localename SQLITE_MISUSE OFF_HEAP _communicate _save_bytes_no_memo HAS_ALPN _is_comparable_dtype _getmembers
removesuffix make_related usr/local/share/applications src/main/java/com/example/service/impl/UserServiceImpl docs/getting-started/installation-guide
//www example/products/category/item-details en-us/articles/how-to-reset-your-password node_modules/react-dom/server
home/user/projects/data-pipeline/config 2023-01-15 2024/11/30 2019-2020 1999-12-31 year-over-year state-of-the-art user-friendly content-type
text/html application/json x-forwarded-for AWS_ACCESS_KEY_ID AWS_SECRET_ACCESS_KEY DATABASE_URL MAX_RETRY_COUNT DEFAULT_TIMEOUT_SECONDS JAVA_HOME
PYTHONPATH GITHUB_ACTIONS LOG_LEVEL ENABLE_FEATURE_FLAGS wp-content/uploads/2021/05/image-1024x768 api/v1/users/profile/settings
blog/2022/03/the-best-way-to-learn and/or either/or --------------- ________________ //////////////// +++++++++++++++ INTERNATIONAL BUSINESS MACHINES
TERMS AND CONDITIONS OF THE AGREEMENT WITHOUT WARRANTY LIMITATION LIABILITY PROVIDED SOFTWARE 1000000 0123456789 1234567890 10000000000000
""".split()
# How often each ordinary string counts, so that pairs they never hold speak for random strings.
_WEIGHT = 3
_CAPITALS, _SMALL, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
# Alphabets in which keys are usually written.
_ALPHABETS = [_CAPITALS + _SMALL + _DIGITS + more for more in ("+/_-", "", "+/")] + [_SMALL + _DIGITS, _CAPITALS + "234567", _DIGITS + "abcdef"]


def default_samples() -> list[tuple[str, bool]]:
    """Strings, and whether they are random; the same ones at every call."""
    rng = random.Random(7)
    made = [("".join(rng.choices(_ALPHABETS[i % len(_ALPHABETS)], k=40)), True) for i in range(600)]
    return made + [(text, False) for text in _ORDINARY] * _WEIGHT
